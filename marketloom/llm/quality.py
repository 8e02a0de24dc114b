"""Quality rules, kept as a ledger of measurements and failure bits. Built-in functions only.

:func:`ledger` reads each text once and records what every rule found. Store that table: policies,
their comparison and their ablations are bit operations on it and never touch a text again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from marketloom.functions.numeric import null_to_zero
from marketloom.llm.columns import WORD_PATTERN, bind_once, with_struct_fields

# Each rule's condition for failure. A rule's place is its bit, so new rules go at the end.
QUALITY_RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols >= 3 AND 10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "stuttering": "n_doubled_words >= 4 AND 4 * n_doubled_words > n_words",
    "insults": "n_insults >= 2 AND 400 * n_insults > n_words",
}

# Common English terms of abuse.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

_PHRASE_WORDS = 5


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned choice of the rules whose failure rejects a document."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bits of the policy's rules."""
        return sum(rule_bit(rule) for rule in set(self.rules))

    def rejects(self) -> Column:
        """Whether a ledger row fails this policy."""
        return col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
JUNK_POLICY = QualityPolicy(
    2,
    BASE_POLICY.rules
    + (
        "symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)
CURRENT_POLICY = QualityPolicy(3, JUNK_POLICY.rules + ("insults",))


def rule_bit(rule: str) -> int:
    """The value that a failure of this rule adds to ``failure_bits``."""
    if rule not in QUALITY_RULES:
        raise ValueError(f"Unknown quality rule {rule!r}")
    return 1 << list(QUALITY_RULES).index(rule)


def compute_quality_metrics(
    docs: DataFrame, text: str = "text", insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Add each text's measurements, and ``failure_bits`` with one bit per entry of :data:`RULES`.

    Words are runs without ASCII white space, and lengths are in code points. ``n_lines`` counts
    lines with a word and ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words`` counts
    the words inside five-word phrases that occur more than once, and ``n_doubled_words`` those
    equal to the word before.

    A null text is measured as an empty one: all zeros, failing ``too_short``. Texts of any length
    are measured whole. Every row is measured on its own, so repeated rows stay and an empty table
    stays empty. Other columns pass through, unless a new column takes their name.
    """
    whole = coalesce(col(text), lit(""))
    words = regexp_extract_all(whole, lit(WORD_PATTERN), 0)
    measured = with_struct_fields(
        docs,
        bind_once(words, lambda found: _compute_text_metrics(whole, found, insults)),
    )
    bits = [
        expr(fails).cast("long") * rule_bit(rule)
        for rule, fails in QUALITY_RULES.items()
    ]
    return measured.withColumn("failure_bits", reduce(Column.bitwiseOR, bits))


def apply_policy(
    entries: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to the rows of a ledger."""
    return entries.withColumns(
        {"kept": ~policy.rejects(), "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    entries: DataFrame, policies: Sequence[QualityPolicy] = (CURRENT_POLICY,)
) -> DataFrame:
    """One row per policy and rule in it: what the rule rejects, and what dropping it would rescue.

    ``failed`` counts the documents that fail the rule, ``rescued`` those that fail no other rule
    of the policy, and ``kept_without`` all that would then be kept. ``fails_with`` holds the bits
    of the policy's other rules that ever fail along with it. An empty ledger gives zeros.
    """
    bits = col("failure_bits")
    patterns = entries.groupBy(bits).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def effect(policy: QualityPolicy, rule: str) -> Column:
        fails = bits.bitwiseAND(rule_bit(rule)) != 0
        others = bits.bitwiseAND(policy.mask & ~rule_bit(rule))
        figures = {
            "failed": F.sum(when(fails, col("documents"))),
            "rescued": F.sum(when(fails & (others == 0), col("documents"))),
            "rescued_words": F.sum(when(fails & (others == 0), col("words"))),
            "kept_without": F.sum(when(others == 0, col("documents"))),
            "fails_with": bit_or(when(fails, others)),
        }
        return struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            *[null_to_zero(figure).alias(name) for name, figure in figures.items()],
        )

    effects = [effect(policy, rule) for policy in policies for rule in policy.rules]
    return patterns.agg(array(*effects).alias("effects")).select(inline("effects"))


def _compute_text_metrics(
    text: Column, words: Column, insults: Sequence[str]
) -> Column:
    """Every measurement of one text, as a struct."""
    insult = "|".join(rf"\Q{term.lower()}\E" for term in insults) or "(?!)"

    def record(solid: Column, rare: Column, lines: Column) -> Column:
        def characters(kind: str) -> Column:
            return length(rare) - length(regexp_replace(rare, kind, ""))

        counts = {
            "n_words": size(words),
            "word_chars": length(solid),
            "n_symbols": characters("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": size(lines),
            "n_letters": length(solid) - characters(r"\P{IsAlphabetic}"),
            "n_capitals": characters(r"\p{Lu}"),
            "n_doubled_words": size(
                F.filter(words, lambda w, at: w == get(words, at - 1))
            ),
            "n_insults": regexp_count(text, lit(rf"(?iu)\b(?=\S)(?:{insult})s?\b")),
        }
        return struct(
            [count.cast("long").alias(name) for name, count in counts.items()]
        )

    def from_characters(solid: Column) -> Column:
        # Most of a text is a to z. Only what is left is searched for each kind of character.
        rare = regexp_replace(solid, "[a-z]+", "")
        worded = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return bind_once(
            rare,
            lambda left: bind_once(worded, lambda lines: record(solid, left, lines)),
        )

    return bind_once(concat_ws("", words), from_characters)


def _count_repeated_phrase_words(words: Column) -> Column:
    """How many words lie in a five-word phrase that the text holds more than once.

    A text whose phrases all hash apart has none. In the others, sorting plain numbers (a phrase's
    hash above its place) finds the few suspects cheaply. Only they are then sorted by their
    wording, which makes the count exact.
    """

    def phrase(place: Column) -> list[Column]:
        return [get(words, place + step) for step in range(_PHRASE_WORDS)]

    def spelled(number: Column) -> Column:
        place = number.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *phrase(place)).alias("wording"), place.alias("place")
        )

    def covered(places: Column) -> Column:
        fresh = transform(
            places,
            lambda place, at: least(lit(_PHRASE_WORDS), place - get(places, at - 1)),
        )
        return aggregate(fresh, lit(0), lambda so_far, count: so_far + count)

    def count(hashes: Column) -> Column:
        numbered = transform(
            hashes,
            lambda hashed, place: shiftleft(hashed.cast("long"), 32).bitwiseOR(place),
        )
        suspects = transform(
            _find_duplicate_items(numbered, lambda number: shiftright(number, 32)),
            spelled,
        )
        repeated = _find_duplicate_items(suspects, lambda suspect: suspect["wording"])
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(
            bind_once(sort_array(repeated["place"]), covered)
        )

    places = sequence(lit(0), size(words) - _PHRASE_WORDS)
    hashed_phrases = transform(places, lambda place: F.hash(*phrase(place)))
    return when(
        size(words) > _PHRASE_WORDS, bind_once(hashed_phrases, count)
    ).otherwise(0)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Items must sort by their key first."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(get(ordered, at - 1)))
            | (key(item) == key(get(ordered, at + 1))),
        )

    return bind_once(sort_array(items), beside_an_equal)
