"""Removal of runs of lines that the corpus already holds. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from marketloom.llm.columns import (
    ASCII_WHITESPACE,
    bind_once,
    unique_column_name,
    with_struct_fields,
)
from marketloom.operators.joins import join_lookup
from marketloom.sources.workspace import materialize


def remove_repeated_lines(
    docs: DataFrame,
    window: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Cut every run of ``window`` lines that occurs earlier in the corpus, and keep the first.

    "Earlier" goes by id, then by place in the text. Lines end at ``\\n`` and are compared without
    their outer white space. Blank lines are not counted in a window, and go only if they lie inside
    one that goes. Overlapping windows are merged, so a repeated passage of any length goes whole.
    With ``passage_words``, a run of fewer lines is a window too if it has more words than that,
    which finds a repeated paragraph that is stored as one line. Lines are never cut in part.

    Returns every row with its text shortened, plus ``removed_spans`` (``first`` and ``last`` line,
    from 0), ``n_lines`` (before) and ``n_removed_lines``. Other columns pass through, unless a new
    column takes their name. A null text stays null and has no lines; a text with fewer than
    ``window`` lines is unchanged; a full copy becomes empty; long texts are handled whole. A null
    id comes first, and rows that tie on the id are ordered by a hash of their text. Rows equal in
    both count as one document and get the same result. An empty table stays empty.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    identity = struct(col(id_column).alias("id"), xxhash64(text).alias("content"))
    owner = unique_column_name(docs, "owner")
    spans = unique_column_name(docs, "spans")
    windows = inline(_hash_line_windows(col(text), window, passage_words))
    cuts = _find_duplicate_spans(docs.select(identity.alias("doc"), windows)).toDF(
        owner, spans
    )

    def shortened(lines: Column, removed: Column) -> Column:
        count = coalesce(array_size(lines), lit(0)).cast("long")
        gone = aggregate(
            removed, lit(0), lambda n, span: n + span["last"] - span["first"] + 1
        )
        return struct(
            array_join(_lines_outside_spans(lines, removed), "\n").alias(text),
            removed.alias("removed_spans"),
            count.alias("n_lines"),
            gone.cast("long").alias("n_removed_lines"),
        )

    record = bind_once(
        split(text, "\n"), lambda lines: shortened(lines, coalesce(spans, array()))
    )
    # Hashing each partition's cuts lets its texts stream past unsorted, at every size.
    joined = join_lookup(
        docs.withColumn(owner, identity), cuts.hint("shuffle_hash"), owner, "left"
    )
    return with_struct_fields(joined, record).drop(owner, spans)


def _find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """``doc, spans``: the merged spans of each document's windows that are not the first of a kind.

    Only hashes are shuffled. A window that a large share of the corpus holds is folded within each
    task to find its first place, and split across tasks when it is joined back.
    """
    windows = materialize(windows)
    place = struct("doc", "first")
    repeated = (
        windows.groupBy("high", "low")
        .agg(F.min(place).alias("origin"), F.count("*").alias("count"))
        .filter(col("count") > 1)
    )
    return (
        join_lookup(windows, repeated, ["high", "low"])
        .filter(place != col("origin"))
        .groupBy("doc")
        .agg(
            bind_once(collect_set(struct("first", "last")), _merge_spans).alias("spans")
        )
    )


def _hash_line_windows(text: Column, size: int, passage_words: int | None) -> Column:
    """A text's overlapping windows: a 128-bit hash in two halves, and the first and last line."""

    def numbered(line: Column, at: Column) -> Column:
        content = btrim(line, lit(ASCII_WHITESPACE))
        words = lit(0) if passage_words is None else _word_count(line)
        return struct(at.alias("at"), content.alias("content"), words.alias("words"))

    def describe(run: Column) -> Column:
        return struct(
            xxhash64(lit(0), run["content"]).alias("high"),
            xxhash64(lit(1), run["content"]).alias("low"),
            run[0]["at"].alias("first"),
            element_at(run, -1)["at"].alias("last"),
        )

    def is_passage(run: Column) -> Column:
        return aggregate(run, lit(0), lambda n, line: n + line["words"]) > passage_words

    def slide(lines: Column) -> Column:
        shorter = () if passage_words is None else range(1, size)
        passages = [
            F.filter(_sliding_windows(lines, count), is_passage) for count in shorter
        ]
        return transform(concat(_sliding_windows(lines, size), *passages), describe)

    every_line = transform(split(text, "\n"), numbered)
    return bind_once(F.filter(every_line, lambda line: line["content"] != ""), slide)


def _word_count(line: Column) -> Column:
    """A line's words, counted by plain replacements, which cost less than a pattern.

    A line holds no ``\\n``, so one can mark the end of each space. Marks before a space are taken
    out again, which leaves one before every word and one at the very end.
    """
    spaced = concat(lit(" "), line, lit(" "))
    for other in ASCII_WHITESPACE.replace(" ", ""):
        spaced = replace(spaced, lit(other), lit(" "))
    marked = replace(replace(spaced, lit(" "), lit(" \n")), lit("\n "), lit(" "))
    return octet_length(marked) - octet_length(line) - len("  \n")


def _sliding_windows(lines: Column, count: int) -> Column:
    """Every run of ``count`` consecutive lines."""
    starts = F.slice(lines, 1, greatest(F.size(lines) - count + 1, lit(0)))
    return transform(starts, lambda _, at: F.slice(lines, at + 1, count))


def _merge_spans(windows: Column) -> Column:
    """Windows joined into sorted spans wherever they overlap, touch or lie within each other.

    First and last lines are sorted apart. A span ends where as many windows have closed as opened.
    """

    def apart(last: Column, first: Column) -> Column:
        return coalesce(first > last + 1, lit(True))

    def spans(firsts: Column, lasts: Column) -> Column:
        opening = F.filter(firsts, lambda first, at: apart(get(lasts, at - 1), first))
        closing = F.filter(lasts, lambda last, at: apart(last, get(firsts, at + 1)))
        return zip_with(
            opening, closing, lambda a, b: struct(a.alias("first"), b.alias("last"))
        )

    return bind_once(
        sort_array(windows["first"]),
        lambda firsts: bind_once(
            sort_array(windows["last"]), lambda lasts: spans(firsts, lasts)
        ),
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """The lines before, between and after sorted spans."""

    def stretch(at: Column) -> Column:
        start = coalesce(get(spans, at - 1)["last"] + 1, lit(0))
        end = coalesce(get(spans, at)["first"], array_size(lines))
        return F.slice(lines, start + 1, end - start)

    return flatten(transform(sequence(lit(0), F.size(spans)), stretch))
