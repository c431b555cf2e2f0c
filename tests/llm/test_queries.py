"""Test the built-in reports and the corpus pipeline on the smallest test datasets."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopwatch.llm import plain_sql, queries
from shopwatch.llm.frames import saved
from tests.llm.support import words_in
from tests.llm.test_chat import ROLES, SCHEMA
from tests.llm.test_jaccard_join import brute_force_near_duplicates
from tests.llm.test_language_model import expected_rows
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_token_files import tokenizer_file
from tests.support import assert_same_rows, connect_duckdb, make_df, collect_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )


@pytest.fixture(scope="module")
def leaking(data_dir, texts) -> set[int]:
    benchmark_items = [
        text
        for (text,) in connect_duckdb(data_dir)
        .sql("SELECT text FROM benchmark")
        .fetchall()
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item.casefold() in text.casefold() for item in benchmark_items)
    }


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def token_digests(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    start = 0
    digests = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        digests.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    return digests


@pytest.mark.parametrize("name", ["similar_documents", "similar_lines"])
def test_report_matches_reference_sql(spark, data_dir, name):
    expected = (
        connect_duckdb(data_dir).sql(getattr(plain_sql, name.upper())).to_arrow_table()
    )
    assert_same_rows(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_benchmark_leaks(spark, data_dir, leaking):
    contaminated_df = queries.benchmark_leaks(spark, data_dir).filter("contaminated")
    assert {row.doc_id for row in contaminated_df.collect()} == leaking != set()


def test_repeated_passages(spark, data_dir, texts):
    sizes = [len(text.encode()) for text in texts.values()]
    assert collect_rows(queries.repeated_passages(spark, data_dir)) == [
        (doc_id, size, size - len(retained_bytes), n_spans, sha256(retained_bytes))
        for doc_id, size, (retained_bytes, n_spans) in zip(
            texts, sizes, reference_remove_repeats(texts.values(), 400)
        )
    ]


def test_chat_digests(spark, data_dir):
    reference_sql = """SELECT conv_id, count(*),
            string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn),
            coalesce(string_agg(text, '' ORDER BY turn) FILTER (role = 'assistant'), '')
        FROM conversations GROUP BY 1 ORDER BY 1"""
    actual = collect_rows(
        queries.compute_chat_digests(
            queries.read_table(spark, data_dir, "conversations")
        )
    )
    assert [row[:5] for row in actual] == [
        (
            conv_id,
            n_turns,
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
        for conv_id, n_turns, transcript, assistant_text in connect_duckdb(data_dir)
        .sql(reference_sql)
        .fetchall()
    ]


def test_chat_digests_validate_every_conversation(spark, either_plan):
    # Synthetic conversations. The long ones span multiple chunks.
    cases = [
        (None, "ua", True, None),
        (1, "suatta", True, None),
        (2, "uau", False, None),
        (3, "uaaua", False, 2),
        (4, "a", False, 0),
        (5, "u-xa", False, 1),
        (6, "s" + "ua" * 300, True, None),
        (7, "ua" * 300 + "u", False, None),
        (8, "ua" * 128 + "a" + "ua" * 200 + "a", False, 256),
    ]
    rows = [
        (conv_id, turn, ROLES[role_code], "Hi")
        for conv_id, role_codes, *_ in cases
        for turn, role_code in enumerate(role_codes)
    ]
    digests = queries.compute_chat_digests(make_df(spark, SCHEMA, rows[::-1]))
    assert collect_rows(digests, "conv_id", "n_turns", "valid", "first_fault") == [
        (conv_id, len(role_codes), *expected)
        for conv_id, role_codes, *expected in cases
    ]


def test_source_mix(spark, data_dir, texts):
    rows = queries.source_mix(spark, data_dir).collect()
    sampled_words = Counter()
    max_doc_size = Counter()
    for row in rows:
        assert (
            row.size == len(words_in(texts[row.doc_id])) and row.taken <= 2 * row.size
        )
        sampled_words[row.source, row.target] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(
        abs(n_words - target) <= max_doc_size[source] / 2
        for (source, target), n_words in sampled_words.items()
    )


def test_token_file_contents(spark, data_dir, texts):
    assert collect_rows(queries.token_file_contents(spark, data_dir)) == token_digests(
        texts.items()
    )


def test_toxicity_scores_on_held_out_labels(spark, data_root):
    labels = queries.read_table(spark, data_root / "sf0.1", "labels")
    scored_df = queries.toxicity_scores(spark, data_root / "sf0.1").filter("held_out")
    rows = scored_df.join(labels, "doc_id").collect()
    assert {zlib.crc32(str(row.doc_id).encode()) % 4 for row in rows} == {2}
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]
    )


def test_language_model_scores(spark, data_dir, texts):
    train_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    actual = collect_rows(queries.language_model_scores(spark, data_dir))
    assert sum(not row[1] for row in actual) == len(train_texts)
    expected = expected_rows(texts.items(), train_texts, 4)
    assert [row[2:7] for row in actual] == [row[2:] for row in expected]


def test_each_pipeline_stage_produces_expected_output(
    spark, data_dir, texts, leaking, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, *args: stage_inputs.append(docs.collect()) or stage(
            spark, docs, *args
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output_rows = collect_rows(corpus_pipeline.run(spark, data_dir))
    raw_ids, non_toxic_ids, deduped_ids, decontaminated_ids, mixed_ids = (
        sorted(row.doc_id for row in rows) for rows in stage_inputs
    )
    assert all(set(rows) <= set(stage_inputs[0]) for rows in stage_inputs)
    toxic_ids = {
        doc_id
        for doc_id in raw_ids
        if len(re.findall("idiot|moron|loser|stupid", texts[doc_id])) > 3
    }
    assert (
        toxic_ids
        and toxic_ids.isdisjoint(non_toxic_ids)
        and len(non_toxic_ids) > 0.8 * len(raw_ids)
    )
    clusters = brute_force_near_duplicates(
        [texts[doc_id] for doc_id in non_toxic_ids], 5, "0.8"
    )[0]
    assert (
        deduped_ids
        == [non_toxic_ids[i] for i, _, root in clusters if i == root]
        != non_toxic_ids
    )
    assert (
        decontaminated_ids
        == [doc_id for doc_id in deduped_ids if doc_id not in leaking]
        != deduped_ids
    )
    assert (
        set(mixed_ids) <= set(decontaminated_ids)
        and max(Counter(mixed_ids).values()) == 2
    )
    assert output_rows == token_digests((doc_id, texts[doc_id]) for doc_id in mixed_ids)


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_pipeline_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, is_empty
):
    long_text = " ".join(map(str, range(100_000)))
    rows = [
        (None, "a", None, "s", None),
        (-1, None, "en", None, 0),
        (-2, "", None, "s", 0),
    ]
    rows += [(-3, "b c", "en", "s", 3)] * 2 + [
        (-4, long_text, "en", "s", 1),
        (None,) * 5,
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = make_df(spark, schema, [] if is_empty else rows).selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("score", "leaks", "size", "copies", "start")
        ),
    )
    *cleaning_stages, (_, final_stage) = corpus_pipeline.STAGES
    for (_, stage), n_rows in zip(cleaning_stages, [7, 6, 6, None], strict=True):
        result = saved(stage(spark, docs, data_dir), "stage")
        assert result.dtypes == docs.dtypes and set(result.collect()) <= set(
            docs.collect()
        )
        assert n_rows is None or result.count() == (0 if is_empty else n_rows)
        docs = result
    assert collect_rows(final_stage(spark, docs, data_dir), "doc_id") == collect_rows(
        docs, "doc_id"
    )
