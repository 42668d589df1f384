from collections import Counter

import pytest

from shardtide.llm import queries, queries_sql
from shardtide.llm.__main__ import JOBS, main
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    generate_text,
    sample,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.minhash_dedup, queries_sql.MINHASH_DEDUP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    columns, expected = sample(sample_dir, sql)
    result_df = job(spark, sample_dir)
    assert result_df.columns == columns
    assert collect_multiset(result_df, "*") == Counter(expected)


def test_cli_lists_and_runs_jobs(spark, folder, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)

    create_documents_df(spark, [(1, generate_text(1, 60)), (2, "short")]).write.parquet(
        f"{folder}/documents.parquet"
    )
    main(["quality_rules", "--data", folder, "--result", f"{folder}/result"])
    assert set(
        collect_multiset(spark.read.parquet(f"{folder}/result"), "doc_id", "kept")
    ) == {
        (1, True),
        (2, False),
    }
