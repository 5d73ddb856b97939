"""Quality rules over whole texts, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit for each rule that failed; a policy is a named, versioned set of
rules. Applying another policy, or asking what each rule costs, is bit
arithmetic on the ledger and never reads the texts again.

A word is a maximal run of characters other than blank and the control
characters tab to carriage return. A null text has no words and fails as an
empty one does. All work is built-in column functions, one row in and one row
out, without a shuffle; only the ablation aggregates, to one row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A reason to doubt a document: `fails` is SQL over the measurements."""

    name: str
    fails: str


# A rule's position is its bit. New rules go to the end, so stored ledgers stay readable.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule("mostly_capitals", "100 * n_upper > 40 * word_chars"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
)

# The rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(r.name for r in RULES),
}
CURRENT = "v1"


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(r) for r in rules)


def _once(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside any window of three words that the text has twice or more.

    The start of each window is packed below a hash of it, in as few bits as the
    text needs, and the longs are sorted: equal windows become neighbours, and
    the words themselves settle whether neighbours are equal. Each start of a
    repeated window then adds the words up to the next such start, three at most.
    """

    def from_hashes(h: Column) -> Column:
        room = F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size(h))))
        return _once(room, lambda high: starts_of_repeats(h, high))

    def starts_of_repeats(h: Column, high: Column) -> Column:
        packed = F.sort_array(F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).bitwiseAND(high).bitwiseOR(i.cast("long"))))

        def equal(a: Column, b: Column) -> Column:
            start = lambda x: x.bitwiseAND(F.bitwise_not(high)).cast("int")
            return reduce(Column.__and__, [F.get(h, start(a) + k) == F.get(h, start(b) + k) for k in range(WINDOW)],
                          a.bitwiseXOR(b).bitwiseAND(high) == 0)

        def starts(p: Column) -> Column:
            twice = F.filter(p, lambda a, i: equal(a, F.get(p, i + 1)) | equal(a, F.get(p, i - 1)))
            return F.sort_array(F.transform(twice, lambda a: a.bitwiseAND(F.bitwise_not(high))))

        return _once(packed, starts)

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"), lambda total, step: total + step)

    return _once(_once(F.transform(words, lambda w: F.xxhash64(w)), from_hashes), covered)


def measure(text: Column) -> Column:
    """The measurements of a text as one struct; a null text measures as an empty one."""
    return _once(F.coalesce(text, F.lit("")), _measurements)


def _measurements(text: Column) -> Column:
    lost = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def of_words(w: Column) -> list[Column]:
        return [F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                _repeated_words(w).alias("n_repeat_words")]

    def of_lines(x: Column) -> list[Column]:
        return [F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")]

    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        _once(words, lambda w: F.struct(*of_words(w))).alias("w"),
        _once(lines, lambda x: F.struct(*of_lines(x))).alias("x"),
        lost(r"[#*$%&|<>]+").alias("n_symbols"),
        lost(r"\p{Lu}+").alias("n_upper"))


MEASURES = {
    "n_words": "w.n_words", "word_chars": "w.word_chars", "n_symbols": "n_symbols", "n_dup_lines": "x.n_dup_lines",
    "n_repeat_words": "w.n_repeat_words", "n_lines": "x.n_lines", "n_upper": "n_upper",
}


def ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: `key`, every measurement, and `failed`, a long with one bit per failed rule."""
    got = docs.select(F.col(key), measure(F.col(text)).alias("_m"))
    measured = got.select(key, *[F.col(f"_m.{path}").cast("long").alias(name) for name, path in MEASURES.items()])
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(RULES)]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits))


def rejected(failed: Column, policy: str = CURRENT) -> Column:
    """Whether a policy rejects a document with these failure bits."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) != 0


def apply_policy(docs: DataFrame, policy: str = CURRENT, text: str = "text") -> DataFrame:
    """The documents that a policy keeps, with their own columns only."""
    measured = F.struct(*[F.col(f"_m.{path}").cast("long").alias(name) for name, path in MEASURES.items()])
    rules = [r for r in RULES if r.name in POLICIES[policy]]
    names = docs.columns
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), measure(F.col(text)).alias("_m"))
    out = out.select("_row", measured.alias("_q")).select("_row", "_q.*")
    return out.filter(~reduce(Column.__or__, [F.expr(r.fails) for r in rules])).select("_row.*")


def ablation(ledgers: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy costs: rule, n_failed, and n_only, the documents that no other rule rejects."""
    whole = F.lit(mask(POLICIES[policy])).cast("long")
    each = []
    for name in POLICIES[policy]:
        own = F.lit(mask((name,))).cast("long")
        each.append(F.struct(
            F.count_if(F.col("failed").bitwiseAND(own) != 0).alias("n_failed"),
            F.count_if(F.col("failed").bitwiseAND(whole) == own).alias("n_only")).alias(name))
    row = ledgers.agg(*each)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"{n}.n_failed").alias("n_failed"), F.col(f"{n}.n_only").alias("n_only"))
        for n in POLICIES[policy]])).alias("r")).select("r.*")
