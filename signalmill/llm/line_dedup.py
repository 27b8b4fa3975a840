"""Near-duplicate line removal using a deletion-neighbourhood join (Bocek, Hunt and Stiller 2007).

Two lines within edit distance ``k`` become equal after at most ``k`` deletions from each. These deletion variants are
hashed into join keys, and the resulting candidate pairs are verified. Only built-in Spark functions are used.

A corpus has about as many variants as characters, so blocking avoids generating those that cannot match. If the shorter
of two near-duplicates is split into ``k + 1`` segments, at least one segment is unedited. That segment is hashed into a
blocking key (``context``), and the search continues on the remainder (``rest``). Contexts that occur in only one line
are pruned, which loses no matches.

The same algorithm runs on words instead of characters to find lines that differ by one word.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.llm.corpus import join_by_id, get_document_texts
from signalmill.operators.joins import Lookup, lookup_join, salted_join
from signalmill.session import materialize

# Approximate limit on how many spans one span expands into before unshared contexts are pruned.
FAN_OUT = 16
# Approximate limit on lines per task for one join key (a variant or an earlier line).
TASK_LINES = 200_000


class Span(NamedTuple):
    """A candidate alignment of a line with one that is ``extra`` characters shorter (0 if this is the shorter line).

    ``size`` is the length of the shorter line's remainder. ``route`` is a hash of the positions removed so far.
    """

    context: Column
    route: Column
    extra: Column
    size: Column
    rest: Column

    @classmethod
    def whole(cls, length_diff: Column) -> "Span":
        size = F.col("length") - length_diff
        return cls(
            F.xxhash64(size), F.xxhash64(length_diff), length_diff, size, F.col("line")
        )


class CharBlockingScheme:
    """Character-level blocking on segments that can be left unchanged by ``max_edits`` edits (Li et al. 2011)."""

    def __init__(self, max_edits: int):
        self.max_edits = max_edits
        self.short_size = 4 * (max_edits + 1) ** 2
        # At least one unedited segment has no more edits than segments on either side, which bounds its shift.
        self.choices = [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]

    def length_of(self, line: Column) -> Column:
        return F.length(line)

    def part_of(self, line: Column, start: Column, width: Column) -> Column:
        return F.substring(line, start, width)

    def without(self, line: Column, start: Column, width: Column) -> Column:
        return F.overlay(line, F.lit(""), start, width)

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Add ``is_close``, which is true if ``line`` is within ``max_edits`` edits of ``earlier_line``."""
        # Edit distance takes quadratic time, so strip the common prefix and suffix first.
        trimmed = _strip_common_prefix_and_reverse(
            _strip_common_prefix_and_reverse(pairs)
        )
        return trimmed.withColumn(
            "is_close", F.levenshtein("line", "earlier_line", self.max_edits) >= 0
        )

    def cut(self, span: Span, segment: Column, shift: Column) -> Span:
        """Hash one segment into the context and remove it from ``rest``. Short spans keep ``rest`` unchanged."""
        begin, end = (
            F.floor(span.size * bound / (self.max_edits + 1)).cast("int")
            for bound in (segment, segment + 1)
        )
        start = begin + shift + 1
        width = F.when(span.size > self.short_size, end - begin).otherwise(0)
        return Span(
            F.xxhash64(span.context, segment, self.part_of(span.rest, start, width)),
            F.xxhash64(span.route, shift),
            span.extra,
            span.size - width,
            self.without(span.rest, start, width),
        )

    def first_contexts(self) -> Column:
        """Return an array of a line's blocking keys after one round of segment removal."""
        spans = (
            self.cut(Span.whole(F.lit(length_diff)), F.lit(segment), F.lit(shift))
            for length_diff, segment, shift in self.choices
        )
        return F.array(*(span.context for span in spans))

    def narrow(self, spans: DataFrame) -> DataFrame:
        """Expand each span into all possible segment removals, for as many rounds as ``FAN_OUT`` allows."""
        choices = F.array(*(F.struct(*map(F.lit, choice)) for choice in self.choices))
        choices = choices.cast("array<struct<for_extra: int, part: int, shift: int>>")
        span = Span(*map(F.col, Span._fields))
        segment = F.col("part")
        is_valid = (F.col("for_extra") == span.extra) & (
            (span.size > self.short_size) | (segment == 0)
        )
        span_cols = [
            value.alias(name)
            for name, value in self.cut(span, segment, F.col("shift"))._asdict().items()
        ]
        branching_factor = max(
            2, sum(length_diff == 0 for length_diff, _, _ in self.choices)
        )
        fan_out = 1
        while fan_out < FAN_OUT:
            spans = (
                spans.select("*", F.inline(choices))
                .filter(is_valid)
                .select("place", *span_cols)
            )
            fan_out = fan_out * branching_factor
        return spans


class WordBlockingScheme(CharBlockingScheme):
    """Word-level blocking for a single edit in lines of at least ``min_words`` words, represented as arrays."""

    def __init__(self, min_words: int):
        super().__init__(max_edits=1)
        # A word is as selective as several characters, so much shorter spans are worth splitting.
        self.min_words, self.short_size = min_words, 4

    def in_words(self, lines: DataFrame) -> DataFrame:
        """Split ``line`` into words, set ``length`` to the word count and add ``is_long`` (at least ``min_words``)."""
        tokenized = lines.withColumn(
            "line", F.explode(F.array(F.array_remove(F.split("line", r"\s"), "")))
        )
        return tokenized.withColumns(
            {"length": F.size("line"), "is_long": F.size("line") >= self.min_words}
        )

    def length_of(self, line: Column) -> Column:
        return F.size(line)

    def part_of(self, line: Column, start: Column, width: Column) -> Column:
        return F.slice(line, start, width)

    def without(self, line: Column, start: Column, width: Column) -> Column:
        return F.concat(
            F.slice(line, 1, start - 1), F.slice(line, start + width, F.size(line))
        )

    def compare(self, pairs: DataFrame) -> DataFrame:
        def common_prefix_length(left: Column, right: Column) -> Column:
            is_equal = F.zip_with(
                left,
                right,
                lambda left_word, right_word: left_word.eqNullSafe(right_word),
            )
            return F.array_position(F.array_append(is_equal, False), False) - 1

        line, other = F.col("line"), F.col("earlier_line")
        affix_length = common_prefix_length(line, other) + common_prefix_length(
            F.reverse(line), F.reverse(other)
        )
        sizes = F.size(line), F.size(other)
        return pairs.withColumn(
            "is_close", F.greatest(*sizes) - F.least(affix_length, *sizes) <= 1
        )


def _split_lines(texts: DataFrame) -> DataFrame:
    """Add a ``lines`` array. Using a generator makes Spark split each text once, rather than once per line accessed."""
    return texts.withColumn("lines", F.explode(F.array(F.split("text", "\n"))))


def _with_line_positions(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.struct("doc_id", "line_no").alias("place"),
        "line",
        F.length("line").alias("length"),
    )


def _extract_nonblank_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return _with_line_positions(lines.filter(F.col("line").rlike(r"\S")))


def _group_line_numbers_by_document(positions: DataFrame) -> Lookup:
    return Lookup(
        positions.groupBy("place.doc_id").agg(
            F.sort_array(F.collect_set("place.line_no")).alias("line_nos")
        )
    )


def _filter_shared_contexts(rows: DataFrame, line_id_col: str) -> DataFrame:
    """Keep rows whose ``context`` occurs in more than one distinct line."""
    is_shared = F.min(F.xxhash64(line_id_col)) != F.max(F.xxhash64(line_id_col))
    shared_contexts = (
        rows.groupBy("context")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("context")
    )
    return lookup_join(rows, shared_contexts, ["context"], "left_semi")


def _generate_deletion_variants(
    lines: DataFrame, scheme: CharBlockingScheme
) -> DataFrame:
    """Given distinct lines, return ``(place, route, variant)`` for each deletion variant that may match another line."""
    spans = lines.withColumn(
        "extra",
        F.explode(F.sequence(F.lit(0), F.least("length", F.lit(scheme.max_edits)))),
    )
    spans = spans.withColumns(Span.whole(F.col("extra"))._asdict())
    max_size = None
    while max_size is None or max_size > scheme.short_size:
        spans = materialize(_filter_shared_contexts(scheme.narrow(spans), "place"))
        max_size = spans.agg(F.max("size")).first()[0] or 0
    # Apply deletions from left to right. Deleting one position past the end is a no-op.
    spans = spans.withColumn("position", F.lit(1))
    remainder = F.col("rest")
    position = F.col("position")
    for _ in range(scheme.max_edits):
        spans = spans.withColumn(
            "position", F.explode(F.sequence(position, scheme.length_of(remainder) + 1))
        )
        spans = spans.withColumns(
            {
                "rest": scheme.without(remainder, position, F.lit(1)),
                "route": F.xxhash64("route", position),
            }
        )
    return spans.select(
        "place", "route", F.xxhash64("context", "rest").alias("variant")
    )


def _strip_common_prefix_and_reverse(pairs: DataFrame) -> DataFrame:
    """Strip each pair's common prefix, found by binary search, and reverse both lines."""
    line, other = F.col("line"), F.col("earlier_line")

    def extend_prefix(length: Column, bit: Column) -> Column:
        next_length = length + F.pow(2, bit).cast("int")
        return F.when(
            F.left(line, next_length) == F.left(other, next_length), next_length
        ).otherwise(length)

    bits = F.sequence(F.floor(F.log2(F.length(line) + 1)), F.lit(0))
    return pairs.withColumn(
        "common", F.aggregate(bits, F.lit(0), extend_prefix)
    ).withColumns(
        {
            name: F.reverse(F.substr(name, F.col("common") + 1))
            for name in ("line", "earlier_line")
        }
    )


def _find_near_duplicate_lines(
    lines: DataFrame, scheme: CharBlockingScheme
) -> DataFrame:
    """Given distinct lines, return the ``place`` of each one within the maximum edit distance of an earlier line.

    Lines with the same variant and route differ only in deleted characters, so the earliest represents the group.
    A variant has few routes regardless of how many lines share it, and hot variants are salted to handle skew.
    """
    variants = _generate_deletion_variants(lines, scheme)
    earliest = (
        variants.groupBy("variant", "route")
        .agg(F.min("place").alias("earlier"))
        .drop("route")
    )
    matches = salted_join(variants, earliest, ["variant"], task_rows=TASK_LINES).select(
        "place", "earlier"
    )
    candidates = materialize(
        matches.filter(F.col("earlier") < F.col("place")).distinct()
    )
    texts = lines.select("place", "line")
    earlier_texts = texts.toDF("earlier", "earlier_line")
    pairs = salted_join(
        candidates.join(texts, "place"),
        earlier_texts,
        ["earlier"],
        task_rows=TASK_LINES,
    )
    # Aggregate before filtering so the optimiser cannot push the comparison into a join condition.
    match_flags = (
        scheme.compare(pairs).groupBy("place").agg(F.max("is_close").alias("is_close"))
    )
    return match_flags.filter("is_close").select("place")


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, word_edit_from: int | None
) -> DataFrame:
    """Return the ``place`` of every line to remove.

    Exact duplicates are identified by SHA-256 truncated to 128 bits and reduced to their first occurrence.
    """
    lines = _extract_nonblank_lines(texts)
    char_scheme = CharBlockingScheme(max_edits)
    digest = F.substring(F.unhex(F.sha2("line", 256)), 1, 16)
    signatures = lines.withColumns(
        {"digest": digest, "contexts": char_scheme.first_contexts()}
    )
    if word_scheme := word_edit_from and WordBlockingScheme(word_edit_from):
        word_contexts = F.when(
            F.col("is_long"), word_scheme.first_contexts()
        ).otherwise(F.array())
        signatures = word_scheme.in_words(signatures).withColumn(
            "contexts", F.concat("contexts", word_contexts)
        )
    signatures = materialize(signatures.select("place", "digest", "contexts"))
    groups = signatures.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        signatures.drop("contexts"),
        groups.filter(F.col("copies") > 1).drop("copies"),
        ["digest"],
    )
    exact_duplicates = duplicates.filter(F.col("place") != F.col("first")).select(
        "place"
    )
    if max_edits == 0 and not word_scheme:
        return exact_duplicates
    contexts = signatures.select(
        "place", "digest", F.explode("contexts").alias("context")
    )
    candidates = (
        _filter_shared_contexts(contexts, "digest")
        .groupBy("digest")
        .agg(F.min("place").alias("place"))
    )
    candidate_docs = _split_lines(
        join_by_id(texts, _group_line_numbers_by_document(candidates), "inner")
    )
    line_structs = F.transform(
        "line_nos", lambda line_no: F.struct(line_no, F.get("lines", line_no))
    )
    candidate_lines = materialize(
        _with_line_positions(
            candidate_docs.select(
                "doc_id", F.inline(line_structs).alias("line_no", "line")
            )
        )
    )
    near_duplicates = (
        [_find_near_duplicate_lines(candidate_lines, char_scheme)] if max_edits else []
    )
    if word_scheme:
        near_duplicates.append(
            _find_near_duplicate_lines(
                word_scheme.in_words(candidate_lines).filter("is_long"), word_scheme
            )
        )
    return reduce(DataFrame.union, near_duplicates, exact_duplicates)


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, word_edit_from: int | None = None
) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits (Levenshtein) of an earlier line in the input.

    If ``word_edit_from`` is set, lines with at least that many words are also compared by word, and removed if they
    differ from an earlier one by at most one insertion, deletion or substitution. Words are split on ASCII whitespace.

    Lines are split on line feeds and ordered by document id, then line number. Returns one row per document with
    ``doc_id``, the remaining ``text``, ``n_lines`` (the original line count) and ``removed_lines`` (zero-based).

    Blank lines are always kept, and long lines are not truncated. A null text becomes an empty string and counts as
    one blank line. Rows with a null id and all other columns are ignored. Rows with the same id count once (see
    :func:`get_document_texts`). Empty input produces empty output.
    """
    if max_edits < 0:
        raise ValueError("The number of edits cannot be negative.")
    if word_edit_from is not None and word_edit_from < 1:
        raise ValueError("A line needs at least one word to be compared by words.")
    texts = get_document_texts(docs)
    annotated = _split_lines(
        join_by_id(
            texts,
            _group_line_numbers_by_document(
                _find_duplicate_lines(texts, max_edits, word_edit_from)
            ),
            "left",
        )
    )
    annotated = annotated.withColumn("removed_lines", F.coalesce("line_nos", F.array()))
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return annotated.select(
        "doc_id",
        text.alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        "removed_lines",
    )
