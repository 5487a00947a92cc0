"""Personal data in texts: fixed formats, and what stands where they stand.

Formats with a check (e-mail, IP address, card number, phone number) are the seed
entities.  The two words before an entity are its lexical pattern.  Patterns and
the identifier-like words found behind them form a graph: a pattern is trusted
for a kind if most of the distinct words behind it are of that kind, and a word
takes the kind of a trusted pattern.  Kinds compete, so a pattern such as "of
the", behind which anything stands, is never trusted.  Once a round takes in no new
word, those taken in are reported wherever they occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.tables import row_key, stored

KINDS = ("email", "ip", "card", "phone")
LEAST_SEEDS = 5  # distinct entities behind a trusted pattern
LEAST_SHARE = 0.7  # of the distinct words behind it
# Long texts are cut into pieces of so many characters to look at what stands before a
# match; arrays are summed and compared in runs of so many items.  Either way the work
# for one match does not grow with the text.
PIECE_CHARS = 1000
RUN_ITEMS = 200

# Possessive, and begun only where a run begins or the last match ended: the
# matches are those of the plain patterns, without their backtracking.
_LOCAL, _DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word with a digit or an at sign may be an identifier, and so may neighbouring
# groups of digits, with blanks, brackets and hyphens between them.
_DIGITS = r"\(?[0-9][0-9()-]*+"
CANDIDATE = (
    rf"(?<!\S)(?:{_DIGITS}(?:\x20(?:-\x20)?{_DIGITS}(?=[.,;:!?]*+(?:\s|\z)))++"
    r"|(?=[^\s0-9@]*+[0-9@])\S++)"
)

_SPAN = "struct<kind: string, start: bigint, end: bigint, value: string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """The array cut into arrays of ``RUN_ITEMS``."""
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / RUN_ITEMS).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * RUN_ITEMS + 1, F.lit(RUN_ITEMS)))


def _sums(items: Column, first: Column) -> Column:
    """``first``, then the sum of it and the first item, of it and the first two, and so on."""
    return F.aggregate(items, F.array(first), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))


def _running_sums(items: Column) -> Column:
    """Sums of the first item, the first two, and so on.

    Appending copies an array, so each run is summed on its own, from the sum of all before it.
    """

    def sums(runs: Column) -> Column:
        before = _sums(F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda a, b: a + b)), F.lit(0))
        own = F.zip_with(runs, F.slice(before, F.lit(1), F.size(runs)), lambda run, first: F.slice(_sums(run, first), F.lit(2), F.size(run)))
        return F.flatten(own)

    return _with(items, lambda known: _with(_runs(known), sums))


def _located(text: Column, pattern: str, kind: str) -> Column:
    """Array of (kind, start, end, value) of a pattern's matches, in code points.

    The texts between matches give their places: each match starts where the
    lengths of all before it end.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)

    def spans(found: Column) -> Column:
        sizes = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda match, gap: gap + F.length(match))
        return F.zip_with(
            found,
            _running_sums(sizes),
            lambda match, end: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(match)).cast("bigint").alias("start"),
                end.cast("bigint").alias("end"),
                match.alias("value"),
            ),
        )

    located = _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
    return F.when(F.regexp_like(text, F.lit(pattern)), located).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _holds(span: Column, kind: str) -> Column:
    """The check of a kind's matches."""
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return F.regexp_like(value, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
    if kind == "card":
        number = F.when(F.length(digits).between(13, 19), digits).otherwise("1")

        def add(total: Column, place: Column) -> Column:
            digit = F.substring(number, -place, F.lit(1)).cast("int")
            return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

        return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _checked(text: Column, kind: str) -> Column:
    return F.filter(_located(text, PATTERNS[kind], kind), lambda span: _holds(span, kind))


def _pattern_before(pieces: Column, start: Column) -> Column:
    """The last two words before ``start``, in lower case; words end where a whole piece has none."""
    piece = F.floor(start / PIECE_CHARS).cast("int")
    own = F.substring(F.coalesce(F.get(pieces, piece), F.lit("")), F.lit(1), (start % PIECE_CHARS).cast("int"))
    before = F.concat(F.when(piece > 0, F.get(pieces, piece - 1)).otherwise(""), own)
    # The first part takes all it can, so that words are looked for from the end.
    return F.lower(F.regexp_extract(before, r"(?s)^.*(?<!\S)(\S+\s+\S+)\s+\S{0,2}$", 1))


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``; ``spans`` are in order of their places.

    A run of spans is compared only with those of ``others`` that lie in its stretch.
    """

    def rest(run: Column) -> Column:
        first, last = run[0]["start"], F.element_at(run, -1)["end"]
        near = F.filter(others, lambda o: (o["start"] < last) & (first < o["end"]))
        free = lambda near: F.filter(run, lambda s: ~F.exists(near, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
        return _with(near, free)

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), F.flatten(F.transform(_runs(spans), rest))).otherwise(spans)


def _kinds_of_words(found: DataFrame) -> DataFrame:
    """(value, kind) of the words that trusted patterns take in."""
    seen = found.select(F.inline("seen")).select("value", F.nullif("kind", F.lit("")).alias("kind"), "pattern")
    # Copies of a document add nothing: each word counts once behind a pattern.
    edges = stored(seen.where("pattern != ''").distinct(), "pii-graph")
    # A word keeps its kind, so trust only grows and the rounds come to an end.
    taken, n_taken = edges.where("false").select("value", "kind"), 0
    while True:
        labelled = edges.join(taken.withColumnRenamed("kind", "new"), "value", "left").select(
            "value", "pattern", F.coalesce("kind", "new").alias("kind")
        )
        counts = labelled.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        trusted = (
            counts.groupBy("pattern")
            .agg(F.sum("n").alias("total"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top"))
            .where((F.col("top.n") >= LEAST_SEEDS) & (F.col("top.n") >= LEAST_SHARE * F.col("total")))
            .select("pattern", F.col("top.kind").alias("new"), (F.col("top.n") / F.col("total")).alias("share"))
        )
        new = (
            edges.where("kind IS NULL")
            .join(taken, "value", "left_anti")
            .join(trusted, "pattern")
            .groupBy("value")
            .agg(F.max(F.struct("share", "new")).alias("best"))
            .select("value", F.col("best.new").alias("kind"))
        )
        taken = stored(taken.union(new), "pii-words")
        n_before, n_taken = n_taken, taken.count()
        if n_taken == n_before:
            return taken


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``learnt``.

    Both are arrays of (kind, start, end, value), by kind in the order of
    ``KINDS``, then start; positions are code points, the end is exclusive.
    ``base`` holds matches of the fixed formats, ``learnt`` further words that
    trusted patterns took in.  Null and empty texts have none; repeated rows are
    returned each.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    checked = [_checked(whole, kind) for kind in KINDS]
    candidates = _located(whole, CANDIDATE, "")
    found = docs.select(
        F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("doc"), whole.alias("whole"),
        F.concat(*checked).alias("base"), candidates.alias("candidates"),
    )
    found = found.select("doc_id", "doc", "whole", "base", _apart(F.col("candidates"), F.col("base")).alias("others"))
    pieces = F.regexp_extract_all("whole", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    found = found.withColumn("seen", F.concat("base", "others"))
    found = found.withColumn("pieces", F.when(F.size("seen") > 0, pieces))
    seen = F.transform("seen", lambda s: s.withField("pattern", _pattern_before(F.col("pieces"), s["start"])))
    found = stored(found.select("doc_id", "doc", "base", seen.alias("seen")), "pii-found")
    learnt = (
        found.select("doc", F.inline("seen"))
        .where("kind = ''")
        .drop("kind", "pattern")
        .join(_kinds_of_words(found), "value")
        .groupBy("doc")
        .agg(F.collect_set(F.struct(_place("kind").alias("place"), "start", "end", "value", "kind")).alias("learnt"))
    )
    in_order = F.transform(F.array_sort("learnt"), lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"]))
    return found.join(learnt, "doc", "left").select(
        "doc_id", "base", F.coalesce(in_order, F.array()).cast(f"array<{_SPAN}>").alias("learnt")
    )


def _place(kind: str) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), F.col(kind))
