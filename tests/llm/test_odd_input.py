"""Test all operators and stages on empty input, nulls, duplicate rows and column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from larder.llm.decontamination import find_contamination
from larder.llm.language import fit_language_model, identify_languages
from larder.llm.mixing import plan_mixture, assign_cyclic_weights
from larder.llm.pseudonyms import pseudonymize
from larder.llm.quality import apply_rule_cascade, plan_cascade
from larder.llm.secrets import find_secrets
from larder.llm.sharding import assign_shards, uniform_shard_weights
from larder.llm.simhash import near_duplicates
from larder.llm.tokens import count_tokens
from larder.llm.toxicity import fit_toxicity, score_toxicity
from larder.runtime import map_concurrently
from tests.llm.corpus import EDGE_CASE_TEXTS, benchmark, generate_text, table

# Output and intermediate column names, plus names that require quoting.
CONFLICTING_COLUMNS = [
    *"kept rejected_by n_words words shard slot score n_tokens secrets personal_data".split(),
    *"fingerprint count size weight lot belief terms token gram lang_pred n_hit Group".split(),
    *"_record _piece _shift _origin _plan _copy _hits _identity _rewritten _key_0".split(),
    "a.b",
    "with space",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xx"}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [{"doc_id": 50, "text": generate_text(1, 80), "source": "a"}] * 2
    rows += [
        {"text": generate_text(2, 80)},
        {"doc_id": 50, "text": generate_text(3, 30_000), "source": ""},
        {},
    ]
    return table(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


@pytest.fixture(scope="module")
def operators(spark, tokenizer_path):
    labels_df = spark.sql(
        "VALUES (3, 1), (4, NULL), (50, 0), (50, 1), (NULL, 0) AS t(doc_id, toxic)"
    )
    return {
        "quality": lambda docs: apply_rule_cascade(
            docs, plan_cascade(docs), ["n_words"]
        ),
        "pseudonyms": lambda docs: pseudonymize(docs, bytes(16)),
        "sharding": lambda docs: assign_shards(docs, uniform_shard_weights(3)),
        "tokens": lambda docs: count_tokens(docs, tokenizer_path),
        "toxicity": lambda docs: score_toxicity(docs, fit_toxicity(docs, labels_df)),
        "contamination": lambda docs: find_contamination(
            docs, benchmark(spark, [(1, "one")])
        ),
        "mixing": lambda docs: plan_mixture(docs, assign_cyclic_weights(docs)),
        "simhash": near_duplicates,
        "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
        "secrets": find_secrets,
    }


@pytest.fixture(scope="module")
def stages(spark, sample_folder):
    return {
        name: lambda docs, stage=stage: stage(spark, docs, sample_folder)
        for name, stage in STAGES
    }


def results(steps: dict, docs) -> dict:
    """Run the steps concurrently and return each step's dtypes and collected rows."""

    def run_step(name: str) -> tuple:
        result_df = steps[name](docs)
        return result_df.dtypes, result_df.collect()

    return map_concurrently(docs.sparkSession, run_step, steps)


def test_operators_handle_edge_case_rows_and_empty_input(operators, odd_docs):
    empty_results = results(operators, odd_docs.limit(0))
    id_counts = Counter(row.doc_id for row in odd_docs.collect())
    for name, (dtypes, rows) in results(operators, odd_docs).items():
        assert Counter(row.doc_id for row in rows) == id_counts, name
        assert len({column.lower() for column, _ in dtypes}) == len(dtypes), name
        assert empty_results[name] == (dtypes, []), name
        if name not in ("mixing", "simhash"):
            assert {
                row[column] for row in rows for column in CONFLICTING_COLUMNS[-12:]
            } == {"mine"}, name


def test_stages_preserve_passthrough_columns(stages, odd_docs):
    empty_results = results(stages, odd_docs.limit(0))
    for name, (dtypes, rows) in results(stages, odd_docs).items():
        added_columns = ("shard", "slot") if name == "sharding" else ()
        assert [
            field for field in dtypes if field[0] not in added_columns
        ] == odd_docs.drop(*added_columns).dtypes
        assert {
            row[column]
            for row in rows
            for column in CONFLICTING_COLUMNS
            if column not in added_columns
        } == {"mine"}
        assert empty_results[name] == (dtypes, []), name
