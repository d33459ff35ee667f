"""Tests for the corpus pipeline: each stage on a synthetic corpus, and a run on empty input."""

from collections import Counter

import corpus_pipeline
from pollhouse.llm.documents import read_table
from pollhouse.sources.scratch import stored
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, replace_random_words, random_words

# A made-up word that stands in for an insult.
TOXIC_WORD = "zorvax"


def write_tables(data_dir, rows, labels):
    documents(rows, "").write.parquet(str(data_dir / "documents.parquet"))
    make_df("doc_id long, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, draw):
    vocabulary = random_words(draw, 400)
    words = [
        draw.choices(vocabulary, k=150) + [TOXIC_WORD] * 3 * (n % 5 == 0)
        for n in range(200)
    ]
    base_rows = [
        (n, " ".join(words[n]), [None, "a", "b", "b"][n % 4]) for n in range(200)
    ]
    duplicate = (300, base_rows[1][1].replace("a", "A"), "a")
    near_duplicate = (301, " ".join(replace_random_words(draw, words[2], 1)), "a")
    null_text_row = (302, None, None)
    empty_text_row = (303, "", "a")
    null_id_row = (None, "no id at all", "a")
    long_row = (304, " ".join(draw.choices(vocabulary, k=100_000)), "c")
    rows = [
        *base_rows,
        base_rows[3],
        duplicate,
        near_duplicate,
        null_text_row,
        empty_text_row,
        null_id_row,
        long_row,
    ]
    data_dir = write_tables(tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(150)])

    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    *document_dfs, encoded_df = results
    assert all(docs.dtypes == results[0].dtypes for docs in document_dfs)
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(row[:3] for row in docs.collect()) for docs in document_dfs
    )
    assert non_toxic == raw - Counter(base_rows[::5])
    assert exact_deduped == non_toxic - Counter(
        [base_rows[1], base_rows[3], null_text_row]
    )
    assert near_deduped == exact_deduped - Counter([near_duplicate])
    assert set(mixed) == set(near_deduped) - {empty_text_row} and set(
        mixed.values()
    ) == {1, 2}
    expected_ids = (row[:1] for row in mixed.elements())
    assert_rows_equal(encoded_df.where("n_tokens > 0").select("doc_id"), expected_ids)


def test_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert result.columns == ["doc_id", "token_ids", "n_tokens"] and result.isEmpty()
