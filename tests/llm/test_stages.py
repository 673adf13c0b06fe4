"""The stages of the corpus pipeline one after another. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

COLUMNS = ["_lang", "lines", "copies", "_slice", "rank", "component_id", "column1"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(11)
    text = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))
    shared = text(30)
    rows = [(i, text(80) + "\n" + text(60), "en", f"s{i % 3}") for i in range(40)]
    rows += [(100, rows[3][1], "en", "s1"), (101, shared + "\n" + text(90), "en", None), (102, text(90) + "\n" + shared, None, "s0"),
             (103, "too short", "en", "s0"), (104, None, None, None), (105, "", "en", "s2"), (None, text(120), "en", "s2")]
    return spark.createDataFrame([(*r, *range(len(COLUMNS))) for r in rows],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} int" for c in COLUMNS))


def test_stages_keep_columns_of_any_name(spark, docs):
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "").cache()
        assert left.columns == docs.columns and stage(spark, docs.limit(0), "").count() == 0
        assert left.where(" OR ".join(f"{c} <> {i}" for i, c in enumerate(COLUMNS))).isEmpty()
        seen[name], docs = {r.doc_id: r.text for r in left.collect()}, left
    assert seen["quality rules"].keys() == {*range(40), 100, 101, 102, None}
    assert "\n" not in seen["line dedup"][102] and 100 not in seen["line dedup"] and 3 in seen["line dedup"]
    assert seen["near-duplicate removal"].keys() == seen["line dedup"].keys()


def test_whole_pipeline_packs_what_its_stages_keep(spark, docs, tmp_path, monkeypatch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate(letters)}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "byte_bpe_50k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert ends.max() <= 1024 and (ends - pieces["length"] == pieces["offset"]).all()
    kept = {None if i != i else int(i) for i in pieces["doc_id"]}
    assert kept <= {*range(40), 101, 102, None} and len(kept) > 20
    # every byte is one token here, and each text that stays is followed by one end
    texts = {r.doc_id: r.text for r in docs.collect()}
    tokens = pieces.groupby("doc_id")["length"].sum()
    copies = pieces[pieces["piece"] == 0].groupby("doc_id").size()
    assert all(tokens[i] == copies[i] * (len(texts[i]) + 1) for i in kept if i is not None and i < 40)
