"""Detect licences in pure Spark SQL using the Dice coefficient between passage and template word bigrams.

A licence is rarely the entire document, so sentences, lines, paragraphs and the full text are each compared. Layout
may be lost, as in text extracted from a web page, so a template-length window is also compared wherever a run of that
template's bigrams starts.

Sets of ``a`` and ``b`` bigrams can only reach a coefficient ``t`` if each has at least ``t / (2 - t)`` times the size
of the other, and their overlap is at least as large. These bounds give two pruning steps: a document-level overlap
filter, which eliminates every template for most documents, and then a passage-level size filter.

The scan is a single pass without a shuffle, and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from beatwatch.llm.license_templates import (
    CATEGORIES,
    PROPRIETARY,
    TEMPLATES,
    LicenseTemplate,
)
from beatwatch.llm.rows import bind_once, json_literal, with_struct_fields

_MATCH_SCHEMA = "struct<dice: double, n_shared: int, license: string, category: string, words: string>"
_COMPILED_TEMPLATES_SCHEMA = "array<struct<license: string, category: string, n_words: int, bigrams: array<string>>>"

# The line separating two paragraphs may contain comment markers or a horizontal rule.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?;|])\s"
_EPSILON = 1e-9

# Notices up to this length can differ between licences by a single word, so their window matches must be exact.
_NOTICE_WORDS = 20


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_dice: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add ``licenses``, ``license``, ``dice`` and ``category`` to every row.

    ``licenses`` lists each licence that matches a passage with at least ``min_dice``, best first, unless another
    licence matches that part of the text better. ``license`` and ``dice`` come from the best match; ties go to the
    match with more shared bigrams, then to the identifier that sorts last. ``category`` is the strictest matched
    category, except that any licence grant overrides "all rights reserved". A licence may start anywhere and span any
    number of paragraphs, but a one-line notice embedded in a longer sentence must match exactly.

    Matching ignores case, punctuation, comment markers, line breaks and the "licence"/"license" spelling. Texts are
    never truncated. If nothing matches, as for null or empty text, ``licenses`` is empty and the other outputs are
    null. Rows are processed independently, so duplicates get identical results and empty input gives empty output.
    Existing columns with the output names are overwritten, and all others are preserved.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    compiled = _compile_templates(docs.sparkSession, templates)
    text = coalesce(col(text_col), lit(""))
    min_ratio = min_dice / (2 - min_dice) - _EPSILON

    def find_matches(candidates: Column) -> Column:
        passage_matches = transform(
            _split_passages(text),
            lambda passage: bind_once(
                extract_words(passage),
                lambda words: _match_passage(words, candidates, min_dice, min_ratio),
            ),
        )
        window_matches = bind_once(
            extract_words(text),
            lambda words: _match_windows(words, candidates, min_dice, min_ratio),
        )
        matches = flatten(concat(passage_matches, window_matches))
        return when(
            F.size(candidates) > 0, bind_once(matches, _best_match_per_license)
        ).otherwise(array())

    return with_struct_fields(
        docs,
        bind_once(
            bind_once(_candidate_templates(text, compiled, min_ratio), find_matches),
            _summarise_matches,
        ),
    )


def extract_words(text: Column) -> Column:
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    """Return word bigrams, including duplicates. ``words`` is evaluated several times, so it must be cheap."""
    n_bigrams = greatest(F.size(words) - 1, lit(0))
    first_words = F.slice(words, 1, n_bigrams)
    second_words = F.slice(words, 2, n_bigrams)
    return zip_with(
        first_words, second_words, lambda first, second: concat(first, lit(" "), second)
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Extract template bigrams with the same expressions used for documents, dropping templates that have none."""
    schema = "array<struct<license: string, category: string, text: string>>"
    df = spark.range(1).select(
        inline(json_literal([template._asdict() for template in templates], schema))
    )
    words = extract_words(col("text"))
    bigrams = array_distinct(bind_once(words, _bigrams))
    rows = df.select(
        "license", "category", F.size(words).alias("n_words"), bigrams.alias("bigrams")
    ).collect()
    return [row.asDict() for row in rows if row.bigrams]


def _candidate_templates(
    text: Column, compiled: Sequence[dict], min_ratio: float
) -> Column:
    """Return the templates that share enough bigrams with the full text for a passage match to be possible."""
    vocabulary = sorted(
        {bigram for template in compiled for bigram in template["bigrams"]}
    )
    known_bigrams = array_distinct(
        F.filter(
            bind_once(extract_words(text), _bigrams),
            lambda bigram: bigram.isin(vocabulary),
        )
    )

    def has_min_overlap(bigrams: Column, template: Column) -> Column:
        min_overlap = F.size(template["bigrams"]) * min_ratio
        return (F.size(bigrams) >= min_overlap) & (
            F.size(array_intersect(template["bigrams"], bigrams)) >= min_overlap
        )

    templates = json_literal(compiled, _COMPILED_TEMPLATES_SCHEMA)
    return bind_once(
        known_bigrams,
        lambda bigrams: F.filter(
            templates, lambda template: has_min_overlap(bigrams, template)
        ),
    )


def _split_passages(text: Column) -> Column:
    parts = (
        split(text, delimiter)
        for delimiter in (_SENTENCE_BREAK, "\n", _PARAGRAPH_BREAK)
    )
    return array_distinct(concat(*parts, array(text)))


def _match_windows(
    words: Column, templates: Column, min_dice: float, min_ratio: float
) -> Column:
    """Match each template against template-length windows that start at each run of its bigrams."""

    def match_template(bigrams: Column, template: Column) -> Column:
        def find_run_starts(shared_flags: Column) -> Column:
            def get_start_position(is_shared: Column, index: Column) -> Column:
                return when(
                    is_shared & ~get(shared_flags, index - 1).eqNullSafe(True),
                    index + 1,
                )

            return array_compact(transform(shared_flags, get_start_position))

        def match_window(start: Column) -> Column:
            window_words = F.slice(words, start, template["n_words"])
            return bind_once(
                window_words,
                lambda window: _match_passage(
                    window, array(template), min_dice, min_ratio
                ),
            )

        starts = bind_once(
            transform(
                bigrams, lambda bigram: array_contains(template["bigrams"], bigram)
            ),
            find_run_starts,
        )
        matches = flatten(transform(starts, match_window))
        return F.filter(
            matches,
            lambda match: (template["n_words"] > _NOTICE_WORDS) | (match["dice"] == 1),
        )

    return bind_once(
        _bigrams(words),
        lambda bigrams: transform(
            templates, lambda template: match_template(bigrams, template)
        ),
    )


def _match_passage(
    words: Column, templates: Column, min_dice: float, min_ratio: float
) -> Column:
    """Return the template matches for one passage that score at least ``min_dice``."""

    def match_bigrams(bigrams: Column) -> Column:
        size = F.size(bigrams)

        def passes_size_filter(template: Column) -> Column:
            template_size = F.size(template["bigrams"])
            return (size >= template_size * min_ratio) & (
                template_size >= size * min_ratio
            )

        def match_template(template: Column) -> Column:
            def build_match(n_shared: Column) -> Column:
                dice = 2 * n_shared / (size + F.size(template["bigrams"]))
                match = struct(
                    dice,
                    n_shared,
                    template["license"],
                    template["category"],
                    array_join(words, " "),
                )
                return when(dice >= min_dice, match.cast(_MATCH_SCHEMA))

            return bind_once(
                F.size(array_intersect(template["bigrams"], bigrams)), build_match
            )

        return array_compact(
            transform(F.filter(templates, passes_size_filter), match_template)
        )

    return bind_once(array_distinct(_bigrams(words)), match_bigrams)


def _best_match_per_license(matches: Column) -> Column:
    """Return the best match per licence, sorted best first.

    A match is dropped if its passage contains, or is contained in, the passage of a better match.
    """

    def drop_superseded(best_matches: Column) -> Column:
        def supersedes(other: Column, match: Column) -> Column:
            is_nested = other["words"].contains(match["words"]) | match[
                "words"
            ].contains(other["words"])
            return (other > match) & is_nested

        return F.filter(
            best_matches,
            lambda match: ~exists(best_matches, lambda other: supersedes(other, match)),
        )

    per_license = transform(
        array_distinct(matches["license"]),
        lambda license_id: array_max(
            F.filter(matches, lambda match: match["license"] == license_id)
        ),
    )
    return sort_array(bind_once(per_license, drop_superseded), asc=False)


def _summarise_matches(matches: Column) -> Column:
    best_match = get(matches, 0)
    precedence = lit([PROPRIETARY, *CATEGORIES])
    ranked_categories = transform(
        matches["category"],
        lambda name: struct(array_position(precedence, name), name.alias("name")),
    )
    licenses = transform(
        matches,
        lambda match: struct(
            *(match[name].alias(name) for name in ("license", "category", "dice"))
        ),
    )
    return struct(
        licenses.alias("licenses"),
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        array_max(ranked_categories)["name"].alias("category"),
    )
