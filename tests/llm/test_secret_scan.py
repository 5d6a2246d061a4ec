"""All credentials in these tests are fake and come from a random number generator."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from tickertone.llm.queries import secret_scan
from tickertone.llm.secret_features import FEATURE_NAMES, Vocabulary
from tickertone.llm.secret_scan import (
    RULES,
    SecretModel,
    find_candidates,
    redact_secrets,
    scan_secrets,
)

FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def finding(n):
    """Build a labelled finding. Each false positive differs from a real secret only in context, path or value."""
    path, prefix, value, is_secret = [
        ("app/config.py", "password=", random_string(n, 12 + n % 17), True),
        ("app/config.py", "token: ", random_string(n, 40, "0123456789abcdef"), True),
        ("app/config.py", "commit ", random_string(n, 40, "0123456789abcdef"), False),
        ("tests/fixtures.py", "password=", random_string(n, 12 + n % 17), False),
        (
            "app/config.py",
            "password=",
            "_".join(random.Random(n).sample(["your", "secret", "goes", "here"], 3)),
            False,
        ),
    ][n % 5]
    return (
        path,
        f"{generate_text(n, 5)} {prefix}",
        value,
        f" {generate_text(-n, 5)}",
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    # A session that has used an Observation can no longer be serialised along with a model.
    spark.range(1).observe(Observation(), count("*")).collect()
    return SecretModel.fit(
        make_df(spark, FINDING_SCHEMA, map(finding, range(1000))), sample_rows=600
    )


def test_held_out_accuracy_for_each_finding_category(spark, model):
    rows = [finding(n) for n in range(5000, 5500)]
    probabilities = dict(
        collect_sorted_rows(
            model.judge(make_df(spark, FINDING_SCHEMA, rows)), "before", "probability"
        )
    )
    for category in range(5):
        assert (
            sum((probabilities[row[1]] >= 0.5) == row[-1] for row in rows[category::5])
            >= 95
        )


def test_each_rule_extracts_expected_value(spark):
    values = {
        "private_key": random_string(1, 64) + "\n",
        "url_password": "p4$$word",
        "assignment": "hunter22",
        "long_token": random_string(2, 30),
    }
    text = (
        "é\U0001f680 -----BEGIN RSA PRIVATE KEY-----\n{private_key}-----END RSA PRIVATE KEY----- "
        "db://me:{url_password}@host PAYMENT_SERVICE_API_KEY_2 = '{assignment}' and {long_token}."
    ).format(**values)
    candidates = find_candidates(documents(spark, [(1, text)])).collect()
    assert (
        {row.rule: text[row.start : row.end] for row in candidates}
        == {row.rule: row.value for row in candidates}
        == values
    )


def test_scans_edge_case_rows_without_truncation_and_redacts_only_secrets(spark, model):
    secret, false_positive = ("".join(finding(n)[1:4]) for n in (7000, 7002))
    filler = generate_text(0, 100_000)
    texts = [None, "", false_positive, f"{secret} é {false_positive} {filler} {secret}"]
    rows = [
        *((n, text, "app/config.py") for n, text in enumerate(texts)),
        (None, "plain", None),
        (None, "plain", None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    counts = scan_secrets(docs, model).selectExpr(
        "doc_id", "n_candidates", "size(secrets)"
    )
    assert collect_sorted_rows(counts) == [
        (None, 0, 0),
        (0, 0, 0),
        (1, 0, 0),
        (2, 1, 0),
        (3, 3, 2),
    ]
    redacted_df = redact_secrets(docs, model)
    expected = [
        (None, "plain"),
        *enumerate([*texts[:3], texts[3].replace(finding(7000)[2], "[REDACTED]")]),
    ]
    assert (
        redacted_df.columns == docs.columns
        and collect_sorted_rows(redacted_df, "doc_id", "text") == expected
    )
    assert scan_secrets(docs.limit(0), model).count() == 0


def test_probabilities_are_unaffected_by_row_order_duplicates_and_save_load(
    spark, model, tmp_path
):
    rows = [
        *map(finding, reversed(range(1000))),
        finding(1),
        ("path", "", "unlabelled", "", None),
    ]
    SecretModel.fit(
        make_df(spark, FINDING_SCHEMA, rows).repartition(3), sample_rows=600
    ).save(spark, str(tmp_path))
    held_out_df = make_df(
        spark, FINDING_SCHEMA, [*map(finding, range(2000, 2020)), (None,) * 5]
    )
    assert collect_sorted_rows(
        SecretModel.load(spark, str(tmp_path)).judge(held_out_df)
    ) == collect_sorted_rows(model.judge(held_out_df))


@pytest.mark.parametrize("rows", [[], [finding(2)], [(None, None, None, None, True)]])
def test_flags_all_candidates_when_training_data_lacks_a_class(spark, rows):
    untrained = SecretModel.fit(make_df(spark, FINDING_SCHEMA, rows))
    assert collect_sorted_rows(
        untrained.judge(make_df(spark, FINDING_SCHEMA, [finding(2)])), "probability"
    ) == [(1.0,)]


def test_features_distinguish_words_from_random_strings():
    vocabulary = Vocabulary.learn([finding(n) for n in range(100)])
    feature_vectors = (
        vocabulary.features("", "", value, "") for value in ("YourSecret", "q7Zx0Vb9Kw")
    )
    word_features, random_features = (
        dict(zip(FEATURE_NAMES, features)) for features in feature_vectors
    )
    assert (
        word_features["length"],
        word_features["dictionary_coverage"],
        random_features["dictionary_coverage"],
    ) == (10, 1, 0)
    assert all(
        word_features[name] < random_features[name]
        for name in ("class_changes", "transition_surprise", "entropy")
    )


def test_assignment_rule_allows_arbitrary_whitespace_and_identifier_length(spark):
    names = [
        "password",
        "PASSWORD_FOR_PRODUCTION_DB",
        "x" * 90 + "Token" + "y" * 90,
        "key" * 100_000,
        "no-such-name",
    ]
    separators = ["=", "  = ", ":\t", " " * 200 + ':=  "', "' => '"]
    texts = [
        f"set {name}{separator}hunter22 now"
        for name in names
        for separator in separators
    ]
    candidates_df = find_candidates(documents(spark, enumerate(texts))).filter(
        "rule = 'assignment'"
    )
    assert collect_sorted_rows(candidates_df, "key.id", "value") == [
        (doc_id, "hunter22") for doc_id in range(4 * len(separators))
    ]


def test_candidates_and_probabilities_match_reference_scan_and_tree_traversal(
    spark, model
):
    rng = random.Random(0)
    fragments = [" ", "\n", "=", ": ", "://u:", "@", "-", "key"]
    texts = [
        "".join(rng.choice([*fragments, *finding(n + 9 * k)[1:3]]) for k in range(12))
        for n in range(300)
    ]
    trees = [tree.toDebugString.split("\n")[1:] for tree in model.forest.trees]

    def predict_tree(lines, features):
        pos = 0
        while condition := re.match(r"( +)If \(feature (\d+) <= (\S+)\)", lines[pos]):
            else_line = f"{condition[1]}Else (feature {condition[2]} > {condition[3]})"
            pos = 1 + (
                pos
                if features[int(condition[2])] <= float(condition[3])
                else lines.index(else_line, pos)
            )
        return float(lines[pos].split()[-1])

    def reference_candidates(text):
        rules, pos = {
            name: re.compile(rule, re.ASCII) for name, rule in RULES.items()
        }, 0
        while pos < len(text):
            name, match = next(
                (
                    (name, m)
                    for name, rule in rules.items()
                    if (m := rule.match(text, pos))
                ),
                (None, None),
            )
            pos = match.end() if match else pos + 1
            if match:
                yield *match.span(1), name

    scored = model.judge(find_candidates(documents(spark, enumerate(texts)))).collect()
    expected = [
        (doc_id, *candidate)
        for doc_id, text in enumerate(texts)
        for candidate in reference_candidates(text)
    ]
    assert (
        sorted((row.key.id, row.start, row.end, row.rule) for row in scored) == expected
    )
    feature_vectors = (
        model.vocabulary.features(row.path, row.before, row.value, row.after)
        for row in scored
    )
    vote_fractions = np.array(
        [
            np.mean([predict_tree(lines, features) for lines in trees])
            for features in feature_vectors
        ]
    )
    # The forest averages leaf class probabilities, which differ from hard votes only in the few impure leaves.
    assert np.abs(vote_fractions - [row.probability for row in scored]).mean() < 0.02


def test_job_trains_on_findings_in_input_directory(spark, tmp_path):
    make_df(spark, FINDING_SCHEMA, map(finding, range(500))).write.parquet(
        f"{tmp_path}/findings.parquet"
    )
    rows = [(n, "".join(finding(n)[1:4]), "app/config.py") for n in (7000, 7002)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(secret_scan(spark, str(tmp_path)).drop("secrets")) == [
        (7000, 1, 1),
        (7002, 1, 0),
    ]
