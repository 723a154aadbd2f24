"""Classify candidates as person names, infer each person's gender, and resolve other references to them.

A word's *evidence* is the log ratio of its mid-sentence capitalised count to its lowercase count in the corpus, minus a
penalty for following articles, as German nouns and non-person names do. A candidate is accepted if it has a title, or
if its word evidence and context log odds sum to more than 0. A long sequence is no more likely to be a name than a
pair, so multi-word candidates score twice their mean word evidence. A sequence usually has one sense per corpus: if it
often appears in non-person contexts, it is accepted only where its local context indicates a person.

Gender is inferred per person, not per word: it differs for ``Mr. Andrea Rossi`` and ``Mrs. Andrea Quimby``.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from bookchit.functions.numbers import zero_if_null, sums
from bookchit.llm.batches import map_arrow_partitions, iter_slices
from bookchit.llm.name_candidates import ARTICLES, CASELESS_LETTER
from bookchit.llm.names import FEMALE, MALE, SURNAME, UNKNOWN
from bookchit.llm.words import split_words
from bookchit.operators.joins import broadcast_if_few_rows, lookup
from bookchit.operators.rows import union_by_name
from bookchit.workspace import materialize, materialize_and_measure

USAGE_TYPES = ("lower", "capitalised", "within_sentence", "after_article")
# In log odds: the bounds on word evidence, the maximum article penalty, and the mid-sentence capitalisation bonus.
EVIDENCE_RANGE = (-3.0, 2.0)
ARTICLE_PENALTY = 4.0
INNER_CAPITAL = 1.5
# Prior log odds for single-word and multi-word candidates, and the bonus for a listed given name.
SINGLE_WORD = -4.5
SEVERAL_WORDS = -1.5
LISTED_GIVEN_NAME = 2.5
# A word is a name corpus-wide if at least this fraction of its capitalised uses are names. Titled uses weigh more.
NAMING_SHARE, TITLED_WEIGHT = 0.1, 10
# A sequence is a non-person entity if its non-person uses minus its person uses reach both this count and fraction.
THING_USES, THING_SHARE = 2, 0.2
_PUNCTUATION = string.punctuation + "«»“”„‘’…"


def count_word_usage(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Count corpus occurrences of each ``word`` in ``words`` by ``USAGE_TYPES``, omitting words with none."""
    words, metrics = materialize_and_measure(
        words.select("word").distinct(), "name-words", rows=F.count("*")
    )
    partial_counts = map_arrow_partitions(
        docs.select("text"),
        _count_usage_in_batches,
        ", ".join(["word string", *(f"{usage} bigint" for usage in USAGE_TYPES)]),
    )
    # Aggregate first to join once per word, not once per slice. Spark would push a semi join below the aggregation.
    return lookup(
        partial_counts.groupBy("word").agg(*sums(*USAGE_TYPES)),
        broadcast_if_few_rows(words, metrics["rows"]),
        "word",
        "inner",
    )


def find_name_mentions(docs: DataFrame, scanned_docs: DataFrame) -> DataFrame:
    """Find the name parts in ``scanned_docs``, which has the columns ``key``, ``candidates`` and ``name_words``.

    Each output row has the text's ``key``, a ``value`` and a ``role`` (``surname`` or the person's gender). Rows with
    ``start`` and ``end`` identify an exact span. Rows without them apply to all other capitalised occurrences of the
    word in that text, including sentence-initial ones only if the word is ``distinctive``.
    """
    candidates = scanned_docs.select("key", inline("candidates")).withColumn(
        "at", col("parts")[0]["start"]
    )
    parts = candidates.select(
        "key", "at", "title", "pronoun", "context", inline("parts")
    )
    parts = materialize(
        parts.groupBy(*parts.columns).agg(F.count("*").alias("copies")),
        "name-candidates",
    )
    names = materialize(
        _select_accepted_names(lookup(parts, count_word_usage(docs, parts), "word")),
        "names",
    )
    is_certain = isnotnull("title") | (size("parts") > 1)
    name_parts = _with_inferred_gender(names).select(
        "key", "title", "gender", is_certain.alias("certain"), inline("parts")
    )
    role = when(col("certain") & col("is_surname"), SURNAME).otherwise(col("gender"))
    name_parts = materialize(name_parts.withColumn("role", role), "name-parts")
    span_mentions = name_parts.filter("certain").select(
        "key", "word", "role", "start", "end"
    )
    return union_by_name(
        span_mentions, _resolve_name_references(name_parts, scanned_docs)
    ).withColumnRenamed("word", "value")


def _select_accepted_names(parts: DataFrame) -> DataFrame:
    """One row per name, with its ``parts``. An ordinary word that only opens the sentence is none of them."""
    mid_sentence_count = zero_if_null("within_sentence") + 1
    log_ratio = log2(mid_sentence_count / (4 * zero_if_null("lower") + 0.5))
    evidence = least(
        greatest(log_ratio, lit(EVIDENCE_RANGE[0])), lit(EVIDENCE_RANGE[1])
    )
    parts = parts.withColumn(
        "evidence",
        evidence - ARTICLE_PENALTY * zero_if_null("after_article") / mid_sentence_count,
    )
    shape = col("shape")
    evidence = col("evidence")
    log_odds = when(shape == "inner", evidence + INNER_CAPITAL).when(
        shape == "opening", evidence
    )
    part_fields = (
        "start",
        "end",
        "word",
        "is_surname",
        "copies",
        "capitalised",
        (evidence > 0).alias("distinctive"),
    )
    candidates = parts.filter(
        "shape != 'opening' OR evidence >= 0 OR listed IS NOT NULL"
    )
    candidates = candidates.groupBy("key", "at", "title", "pronoun", "context").agg(
        sort_array(collect_list(struct(*part_fields))).alias("parts"),
        avg(log_odds.otherwise(least(evidence, lit(0)))).alias("odds"),
        *(min_by(hint, "start").alias(hint) for hint in ("listed", "by_ending")),
    )
    word_score = when(size("parts") > 1, SEVERAL_WORDS + 2 * col("odds")).otherwise(
        SINGLE_WORD + col("odds")
    )
    word_score += LISTED_GIVEN_NAME * isnotnull("listed").cast("int")
    return _drop_non_person_candidates(candidates).filter(
        isnotnull("title") | (word_score + col("context") > 0)
    )


def _drop_non_person_candidates(candidates: DataFrame) -> DataFrame:
    """Drop candidates the corpus uses as non-person entities, unless they have a person cue. Duplicate texts count once."""
    candidates = candidates.withColumn("full", array_join(col("parts")["word"], " "))
    has_person_cue = isnotnull("title") | isnotnull("pronoun") | (col("context") > 0)
    vote_margin = count_if(col("context") < 0) - count_if(has_person_cue)
    is_non_person = vote_margin >= greatest(lit(THING_USES), THING_SHARE * F.count("*"))
    non_persons = (
        candidates.groupBy("full")
        .agg(is_non_person.alias("is_thing"))
        .filter("is_thing")
    )
    return (
        lookup(candidates, non_persons, "full")
        .filter(has_person_cue | isnull("is_thing"))
        .drop("is_thing")
    )


def _with_inferred_gender(names: DataFrame) -> DataFrame:
    """Add the inferred ``gender`` of the person each name refers to.

    Signals in order of precedence: the name's own title; titles of the same full name across the corpus; the given-name
    list; pronouns of the full name across the corpus; titles of its surname in the same text; titles of its given name
    across the corpus; the pronoun of a single-word name; its suffix.
    """
    words = col("parts")["word"]
    names = names.withColumns({"given": words[0], "last": element_at(words, -1)})
    names_with_cues = names.filter("title IS NOT NULL OR pronoun IS NOT NULL")
    multi_word = names_with_cues.filter(size("parts") > 1)
    single_word = names_with_cues.filter(size("parts") == 1)
    for join_keys, names_with_cues, vote_columns in (
        (["full"], multi_word, {"of_person": "title", "by_pronouns": "pronoun"}),
        (["key", "last"], single_word, {"of_surname": "title"}),
        (["given"], multi_word, {"of_given_name": "title"}),
    ):
        majority_votes = (
            _majority_gender(col(input_col)).alias(output_col)
            for output_col, input_col in vote_columns.items()
        )
        names = lookup(
            names, names_with_cues.groupBy(*join_keys).agg(*majority_votes), join_keys
        )
    single_word_pronoun = when(size("parts") == 1, col("pronoun"))
    fallbacks = (
        "of_person",
        "listed",
        "by_pronouns",
        "of_surname",
        "of_given_name",
        single_word_pronoun,
        "by_ending",
    )
    return names.withColumn(
        "gender", coalesce(nullif("title", lit(UNKNOWN)), *fallbacks)
    )


def _majority_gender(gender: Column) -> Column:
    vote_margin = count_if(gender == FEMALE) - count_if(gender == MALE)
    return when(vote_margin > 0, FEMALE).when(vote_margin < 0, MALE)


def _resolve_name_references(
    name_parts: DataFrame, scanned_docs: DataFrame
) -> DataFrame:
    """Resolve a standalone word's role from a full name in the same text, falling back to its most common corpus role."""
    weight = col("copies") * when(isnotnull("title"), TITLED_WEIGHT).otherwise(1)
    by_role = name_parts.filter("distinctive").groupBy(
        "word", "capitalised", "certain", "role"
    )
    known_names = (
        by_role.agg(F.sum(weight).alias("weight"))
        .groupBy("word", "capitalised")
        .agg(
            F.max(struct("certain", "weight", "role"))["role"].alias("role"),
            F.sum("weight").alias("weight"),
        )
        .filter(col("weight") >= NAMING_SHARE * zero_if_null("capitalised"))
    )
    known_names, metrics = materialize_and_measure(
        known_names.select("word", "role"), "known-names", rows=F.count("*")
    )
    doc_words = scanned_docs.select("key", explode("name_words").alias("word"))
    corpus_matches = lookup(
        doc_words, broadcast_if_few_rows(known_names, metrics["rows"]), "word", "inner"
    )
    role_candidates = union_by_name(
        name_parts.withColumn("precedence", when(col("certain"), 0).otherwise(2)),
        corpus_matches.withColumns({"precedence": lit(1), "distinctive": lit(True)}),
    )
    role = F.min(struct("precedence", "start", "role"))["role"]
    return role_candidates.groupBy("key", "word", "distinctive").agg(role.alias("role"))


def _count_usage_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        tokens, codes, line_starts = split_words(
            pc.list_flatten(pc.split_pattern(texts, "\n")), keep_case=True
        )
        trimmed = pc.utf8_trim(tokens, _PUNCTUATION)
        is_lower = _regex_mask(trimmed, r"^\p{Ll}[\p{Ll}\p{M}]*$")
        is_capitalised = _regex_mask(
            trimmed, rf"^(\p{{Lu}}|{CASELESS_LETTER})[\p{{L}}\p{{M}}]+$"
        )
        capitalised_mask = np.append(
            (is_capitalised & ~np.asarray(pc.utf8_is_upper(trimmed)))[codes], False
        )
        capitalised_mask[line_starts] = False
        positions = np.flatnonzero(capitalised_mask)
        prev_tokens = tokens.take(codes[positions - 1])
        follows_article = np.asarray(
            pc.is_in(pc.utf8_lower(prev_tokens), pa.array(ARTICLES, prev_tokens.type))
        )
        total, within_sentence, after_article = (
            np.bincount(selected_codes, minlength=len(tokens))
            for selected_codes in (
                codes,
                codes[positions[_regex_mask(prev_tokens, r"[\pL\pM\pN,;:)&]$")]],
                codes[positions[follows_article]],
            )
        )
        counts = dict(
            zip(
                USAGE_TYPES,
                (
                    total * is_lower,
                    total * is_capitalised,
                    within_sentence,
                    after_article,
                ),
                strict=True,
            )
        )
        # Drop other tokens, such as numbers and URLs, because their counts are all zero.
        is_word = is_lower | is_capitalised
        counts = {usage: count[is_word] for usage, count in counts.items()}
        yield {
            "word": pc.utf8_lower(trimmed.filter(is_word)).cast(pa.string()),
            **counts,
        }


def _regex_mask(tokens: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(tokens, pattern))
