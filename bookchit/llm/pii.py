"""Pseudonymise personally identifiable information (PII) with realistic surrogates.

The mapping from entities to surrogates is one-to-one across the corpus, and no surrogate collides with an original
entity. :mod:`bookchit.llm.entities` detects fixed-format entities, and :mod:`bookchit.llm.persons` detects names.
Only detection results are materialized, keyed by a text fingerprint so that duplicate texts share them.
The edits are broadcast if their measured size is small enough; otherwise the join shuffles the corpus once.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from bookchit.llm.batches import apply_arrow_udf
from bookchit.llm.columns import fingerprint, unique_column_name, left_join_lookup
from bookchit.llm.entities import (
    PREFILTER_PATTERN,
    find_mentions,
    generate_surrogate,
    format_surrogate,
)
from bookchit.llm.name_candidates import (
    NAME_WORD,
    NAME_PART_SCHEMA,
    find_name_candidates,
    is_sentence_start,
)
from bookchit.llm.persons import find_name_mentions
from bookchit.llm.scratch import frees_shuffles
from bookchit.operators.joins import broadcast_if_small, lookup
from bookchit.operators.rows import union_by_name
from bookchit.workspace import keeps_only_result, materialize, materialize_and_measure

_ENTITY_KEY_COLUMNS = ["kind", "value", "role"]
_MAX_STALLED_ATTEMPTS = 20
_SCAN_SCHEMA = f"""struct<
    mentions: array<struct<start: int, end: int, kind: string, value: string, role: string>>,
    candidates: array<struct<title: string, pronoun: string, context: double, parts: array<struct<{NAME_PART_SCHEMA}>>>>,
    name_words: array<string>>"""
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "count": pa.int64()})


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace each PII mention in ``text`` with a surrogate derived from the secret ``key``, and add ``n_replaced``.

    Texts are scanned in full, regardless of length. Texts without mentions, including null and empty ones, are unchanged.
    Returns one row per input row, and identical texts get identical results regardless of id. Other columns are preserved,
    except an existing ``n_replaced``. Empty input gives empty output. Results are deterministic for a given corpus and key.
    An entity gets the same surrogate in another corpus unless it causes a collision there.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    temp_col = unique_column_name(docs, "edits")
    edits = broadcast_if_small(
        materialize(_build_replacements(docs, key).toDF("key", temp_col), "edits")
    )
    edited = left_join_lookup(docs, fingerprint("text"), edits)
    rewrite_udf = arrow_udf(
        _rewrite_batch, "struct<text: string, count: bigint>"
    ).asNondeterministic()
    edited = edited.withColumn(
        temp_col, rewrite_udf(when(isnotnull(temp_col), col("text")), temp_col)
    )
    output_columns = {
        "text": coalesce(col(temp_col)["text"], "text"),
        "n_replaced": col(temp_col)["count"],
    }
    return edited.withColumns(output_columns).drop(temp_col)


@keeps_only_result
def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign a ``surrogate`` to each entity (distinct ``kind``, ``value`` and ``role``) in ``mentions``.

    Each attempt generates one candidate per pending entity. An entity is retried if its candidate is an original value, is
    already assigned, or is shared with an entity that sorts earlier. Raises ``ValueError`` if a kind has no unused values left.
    """
    pending = materialize(mentions.select(*_ENTITY_KEY_COLUMNS).distinct(), "entities")
    originals = pending.select("kind", col("value").alias("surrogate"))
    assigned = []
    stalled_attempts = 0
    entity = struct("value", "role")
    while stalled_attempts < _MAX_STALLED_ATTEMPTS:
        generate_candidates = partial(_generate_surrogates, key, len(assigned))
        surrogate = apply_arrow_udf(
            pending.sparkSession,
            generate_candidates,
            array(*_ENTITY_KEY_COLUMNS),
            "string",
        )
        candidates = materialize(
            pending.withColumn("surrogate", surrogate), "proposals"
        )
        reserved = union_by_name(originals, *assigned).select(
            "kind", "surrogate", lit(True).alias("taken")
        )
        winner = when(count("taken") == 0, F.min(entity)).alias("winner")
        winners = (
            union_by_name(candidates, reserved)
            .groupBy("kind", "surrogate")
            .agg(winner)
            .filter("winner IS NOT NULL")
        )
        resolved = lookup(candidates, winners, ["kind", "surrogate"]).withColumn(
            "won", equal_null("winner", entity)
        )
        resolved, metrics = materialize_and_measure(
            resolved, "surrogates", all=count("*"), won=count_if("won")
        )
        assigned.append(
            resolved.filter("won").select(*_ENTITY_KEY_COLUMNS, "surrogate")
        )
        if metrics["won"] == metrics["all"]:
            return union_by_name(*assigned)
        pending = resolved.filter("NOT won").select(*_ENTITY_KEY_COLUMNS)
        stalled_attempts = 0 if metrics["won"] else stalled_attempts + 1
    raise ValueError(
        f"no free surrogate is left for an entity of the kind {pending.first().kind}"
    )


def derive_corpus_key(docs: DataFrame) -> bytes:
    """Derive a deterministic key for runs that do not supply one. Recomputing it requires every original text."""
    sums = (
        F.sum(fingerprint("text")[half].cast("decimal(38)")) for half in ("high", "low")
    )
    return " ".join(map(str, docs.agg(*sums).first())).encode()


@frees_shuffles
@keeps_only_result
def _build_replacements(docs: DataFrame, key: bytes) -> DataFrame:
    """Build the list of edits for each text with a mention, grouped by text fingerprint (the ``key`` column)."""
    scan_result = apply_arrow_udf(
        docs.sparkSession, _scan_texts, col("text"), _SCAN_SCHEMA
    )
    scanned = docs.select(
        fingerprint("text").alias("key"), scan_result.alias("found")
    ).select("key", "found.*")
    scanned = materialize(scanned, "surveys")
    names = find_name_mentions(docs, scanned).withColumn("kind", lit("name"))
    mentions = materialize(
        union_by_name(scanned.select("key", inline("mentions")), names).distinct(),
        "mentions",
    )
    edit = struct("start", "end", "kind", "value", "surrogate", "distinctive")
    return (
        lookup(mentions, assign_surrogates(mentions, key), _ENTITY_KEY_COLUMNS, "inner")
        .groupBy("key")
        .agg(collect_list(edit))
    )


def _scan_texts(texts: pa.Array) -> list[tuple]:
    """Extract each text's fixed-format mentions, then name candidates and name-like words from the remaining text."""
    texts, results = texts.fill_null(""), []
    for text, prefilter_hit in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist(),
        strict=True,
    ):
        mentions = find_mentions(text) if prefilter_hit else []
        masked = mask_spans(text, mentions)
        results.append(
            (
                mentions,
                list(find_name_candidates(masked)),
                list(set(map(str.lower, NAME_WORD.findall(masked)))),
            )
        )
    return results


def mask_spans(text: str, spans: Iterable[tuple]) -> str:
    """Mask the sorted ``spans`` with NUL characters, preserving the text length."""
    return _replace_spans(
        text, [(start, end, "\0" * (end - start)) for start, end, *_ in spans]
    )


def _generate_surrogates(key: bytes, attempt: int, entities: pa.ListArray) -> list[str]:
    return [
        generate_surrogate(key, *entity, attempt) for entity in entities.to_pylist()
    ]


def _rewrite_batch(texts: pa.Array, edits: pa.Array) -> pa.Array:
    return pa.array(
        (
            _rewrite_text(text.as_py(), row_edits.as_py())
            for text, row_edits in zip(texts, edits, strict=True)
        ),
        _REWRITE_RESULT_TYPE,
    )


def _rewrite_text(text: str | None, edits: list[dict] | None) -> tuple[str | None, int]:
    if not edits:
        return None, 0
    replacements = sorted(_changes(text, edits))
    return _replace_spans(text, replacements), len(replacements)


def _changes(text: str, edits: list[dict]) -> Iterator[tuple[int, int, str]]:
    """Yield replacements for edits with explicit spans, then match the other edits by word in the remaining text."""
    span_edits = sorted(
        (edit["start"], edit["end"], edit["kind"], edit["surrogate"])
        for edit in edits
        if edit["end"]
    )
    yield from (
        (start, end, format_surrogate(text[start:end], *format_args))
        for start, end, *format_args in span_edits
    )
    edits_by_word = {edit["value"]: edit for edit in edits if not edit["end"]}
    for match in NAME_WORD.finditer(
        mask_spans(text, span_edits) if edits_by_word else ""
    ):
        if (edit := edits_by_word.get(match[0].lower())) and (
            edit["distinctive"] or not is_sentence_start(text, match.start())
        ):
            yield *match.span(), format_surrogate(
                match[0], edit["kind"], edit["surrogate"]
            )


def _replace_spans(text: str, replacements: list[tuple[int, int, str]]) -> str:
    segments, cursor = [], 0
    for start, end, replacement in replacements:
        segments += text[cursor:start], replacement
        cursor = end
    return "".join([*segments, text[cursor:]])
