"""Integration tests for the corpus jobs and pipeline on the sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from statistics import mean

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import jobs
from larder.runtime import map_concurrently, defaults
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.llm.corpus import documents, collect_sorted
from tests.llm.test_secrets import expected_secret_spans

NATIVE_JOBS = [jobs.quality_rules, jobs.sharding, jobs.secret_scan, jobs.source_mixing]
MAP_ONLY_JOBS = [
    jobs.pii_pseudonyms,
    jobs.token_counts,
    jobs.toxicity,
    jobs.decontamination,
    jobs.language_id,
]


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return collect_sorted(spark.read.parquet(f"{folder}/documents.parquet"))


@pytest.fixture(scope="module")
def labels(spark, folder):
    return {
        row.doc_id: row
        for row in spark.read.parquet(f"{folder}/labels.parquet").collect()
    }


@pytest.fixture(scope="module")
def frames(spark, folder):
    all_jobs = [corpus_pipeline.run, jobs.simhash_groups, *NATIVE_JOBS, *MAP_ONLY_JOBS]
    with defaults(spark, {jobs.PSEUDONYM_SECRET_CONF: "made up for the test"}):
        return map_concurrently(spark, lambda job: job(spark, folder), all_jobs)


@pytest.fixture(scope="module")
def rows(spark, frames):
    return map_concurrently(spark, lambda job: collect_sorted(frames[job]), frames)


@pytest.mark.parametrize(
    "job", [jobs.quality_rules, jobs.decontamination, jobs.source_mixing]
)
def test_job_matches_reference_sql(frames, folder, job):
    connection = connect_duckdb(folder)
    sql = jobs.get_expected_sql(job.__name__)
    actual_df = frames[job].select(connection.sql(sql).columns)
    assert_matches_sql(actual_df.dtypes, actual_df.collect(), connection, sql)


def test_native_jobs_avoid_python_udfs_and_map_only_jobs_avoid_shuffles(frames, capsys):
    plans = {}
    for job, df in frames.items():
        df.explain()
        plans[job] = capsys.readouterr().out
    assert not [
        job for job in NATIVE_JOBS if re.search("Python|Arrow|Pandas", plans[job])
    ]
    assert not [job for job in MAP_ONLY_JOBS if "Exchange" in plans[job]]
    assert all(plans[job].count("ArrowEvalPython") == 1 for job in MAP_ONLY_JOBS)


def test_quality_filter_matches_labels(rows, labels):
    labeled = [row for row in rows[jobs.quality_rules] if row.doc_id in labels]
    assert not any(row.kept for row in labeled if row.base_failed)
    assert all(
        row.kept == labels[row.doc_id].quality for row in labeled if not row.base_failed
    )


def test_pseudonymization_replaces_all_pii(rows, docs):
    pii_pattern = re.compile(r"\S+@\S+|\+1 \(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b")
    for row, doc in zip(rows[jobs.pii_pseudonyms], docs, strict=True):
        assert not [
            value for value in pii_pattern.findall(doc.text) if value in row.text
        ]
        assert (row.text != doc.text, len(row.text)) == (
            row.n_pseudonyms > 0,
            len(doc.text),
        )


def test_sharding_reports_sizes_and_checksums(rows, docs):
    for row, doc in zip(rows[jobs.sharding], docs, strict=True):
        content = doc.text.encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        assert row.law == "key" and row.grown_shard in (row.shard, 40)
    assert {row.shard for row in rows[jobs.sharding]} == set(range(40))


def test_token_counts_match_reference_tokenizer(rows, docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for row, doc in zip(rows[jobs.token_counts], docs, strict=True):
        count = len(tokenizer.encode(doc.text, add_special_tokens=False))
        assert row == (doc.doc_id, len(doc.text.encode()), count, count > 1024)


def test_toxicity_meets_holdout_accuracy_threshold(rows, labels):
    scored = rows[jobs.toxicity]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert mean(row.predicted == labels[row.doc_id].toxic for row in held_out) > 0.92


def test_language_id_meets_holdout_accuracy_threshold(rows, docs):
    held_out = [
        (row, doc) for row, doc in zip(rows[jobs.language_id], docs) if row.held_out
    ]
    assert all(zlib.crc32(b"%d" % doc.doc_id) % 4 == 2 for _, doc in held_out)
    assert mean(row.lang_pred == doc.lang for row, doc in held_out) > 0.98


def test_secret_scan_matches_expected_digests_and_does_not_flag_clean_documents(
    rows, docs
):
    for row, doc in zip(rows[jobs.secret_scan], docs, strict=True):
        expected = expected_secret_spans(doc.text, group=0)
        spans = ["{}:{}:{}".format(*span) for span in expected]
        counts = Counter(k for k, *_ in expected)
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert set(spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            expected
        )


def test_secret_scan_assignment_spans_start_at_key_name(spark, tmp_path):
    # These credentials are fake test values.
    expected = {
        None: "",
        "password = 1234567": "",
        "😀 password = 12345678": "assign:2:21",
        "token=short ApiKey': 'abcdefgh' passwd:abcdefgh": "assign:12:30,assign:32:47",
        f'token = "{"0" * 32}"': "assign:0:41,hex:9:41",
        f"secret=AKIA{'X' * 12}": "assign:0:23,access:7:23",
        f"AKIA{'X' * 7}TOKEN=abcdefgh": "access:0:16,assign:11:25",
    }
    documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    scanned = collect_sorted(jobs.secret_scan(spark, str(tmp_path)))
    for row, expected_spans in zip(scanned, expected.values(), strict=True):
        assert row.spans == expected_spans
        assert row.base_sha256 == sha256(expected_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        )


def test_pipeline_applies_all_stages(spark, frames, rows, folder, tmp_path):
    doc_counts = Counter(row.doc_id for row in rows[corpus_pipeline.run])
    assert set(doc_counts.values()) == {1, 2}
    assert doc_counts.keys() <= {
        row.doc_id for row in rows[jobs.quality_rules] if row.kept
    }
    groups = [
        row.component_id
        for row in rows[jobs.simhash_groups]
        if row.doc_id in doc_counts
    ]
    assert len(set(groups)) == len(groups)
    assert (
        len({(row.shard, row.slot) for row in rows[corpus_pipeline.run]})
        == doc_counts.total()
    )

    frames[corpus_pipeline.run].write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "benchmark.parquet").symlink_to(f"{folder}/benchmark.parquet")
    assert any(
        row.contaminated and row.doc_id in doc_counts
        for row in rows[jobs.decontamination]
    )
    assert jobs.decontamination(spark, str(tmp_path)).where("contaminated").isEmpty()
