"""Stages of the corpus preparation on small tables made up for the tests."""

from collections import Counter

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents():
    """Texts in two invented languages, with odd rows: null and repeated ids, null and empty texts."""
    words = {"aa": [f"ka{i}lo" for i in range(40)], "bb": [f"du{i}ri" for i in range(40)]}
    rows = []
    for i in range(120):
        lang = "ab"[i % 2] * 2
        text = " ".join(words[lang][(i * 7 + j * j) % 40] + f"x{i}" * (j % 3 == 0) for j in range(40))
        rows.append((i, text, lang, "s" + str(i % 3), len(text)))
    copy = rows[0]
    return rows + [copy, (500, *copy[1:]), (None, rows[3][1] + " one more", "bb", None, 9), (None, rows[5][1] + " two more", "bb", None, 9), (600, None, "aa", "s1", None), (601, "", None, None, 0)]


def test_mix_keeps_rows_with_null_and_repeated_ids_apart(spark):
    rows = [(None, f"text {i}", "aa", "s", 6) for i in range(10)] + [(1, "a b", "aa", "s", 3), (1, "c d", "aa", "s", 3)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()
    # A single source reaches 150 % of its size: every text comes once or twice.
    assert set(Counter(r.text for r in mixed).values()) <= {1, 2} and {r.text for r in mixed} == {r[1] for r in rows}


def test_whole_pipeline(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, DOCUMENT).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    # Copies and texts without words are gone; every other document is packed.
    assert ids <= set(range(120)) | {None} and len(ids) > 100
    assert all(r.length and r.offset + r.n_words <= r.length for r in packed)


def test_copy_with_a_cut_end_is_removed(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:82])), (3, " ".join(words[:60]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]
