"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to a secret's usual names, access keys and long
hexadecimal strings. Any other string of twenty or more letters, digits and
signs is judged by the Shannon entropy of a window that slides over it: the
window's counts change by one character in and one out at each step. The limit
depends on the string's character class. Strings on the allow-list (words and
numbers, by default) are no secrets. Of a string that holds a known form, what is
left around it is judged.

Spans are structs of kind, start and end in code points, end exclusive. Null
texts have none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20  # characters
PIECE = 200  # characters of a string that are judged together
#: Least entropy, in bits a character, for each character class; the first class that fits counts.
#: Long words in one case come close to random letters, so their limit is higher.
ENTROPY_LIMITS = (
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"^(?:[A-Z]?[a-z+/_=-]+|[A-Z+/_=-]+)$", 3.8),
    (r"^[A-Za-z0-9]+$", 3.6),
    (r"", 3.7),
)
#: A run of letters in one case or capitalised, and the parts of a run in camel case: with a vowel or long, or an acronym.
WORD = r"(?<![A-Za-z])(?:[A-Z]?[a-z]{1,19}+|[A-Z]{1,19}+)(?![A-Za-z])"
CAMEL_PART = (
    r"(?:[AEIOU]|(?=[A-Z]?[a-z]*[aeiouy])[A-Z]?|[A-Z](?=[a-z]{3}))[a-z]{1,19}+(?![a-z])|(?<![A-Z])[A-Z]{2,5}(?![a-z])"
)
#: Words, paths and names without digits; numbers; one unit repeated.
ALLOWED = (rf"^(?:[+/_=-]|{WORD}|{CAMEL_PART})++$", r"^[0-9+/_=-]+$", r"^(.{1,8})\1+$")
KINDS = ("assign", "access", "hex", "entropy")

EMPTY = "array<struct<start:int,kind_no:int,end:int,kind:string,found:string>>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern, leftmost first and without overlap, as spans with the text found."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("m")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(EMPTY).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.char_length(x["m"])
        span = F.struct(
            begin.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind_no"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            x["m"].alias("found"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(pairs, start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(EMPTY))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start and then by kind."""
    value = lambda s: F.regexp_extract(s["found"], ASSIGNMENT, 2)
    assigned = F.filter(_matches(text, ASSIGNMENT, "assign"), lambda s: F.char_length(value(s)) >= 6)
    return F.array_sort(
        F.concat(assigned, _matches(text, ACCESS_KEY, "access"), _matches(text, HEXADECIMAL, "hex"))
    )


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(0.0)


def _pieces(string: Column) -> Column:
    """A string cut into pieces that hold all its windows.

    A place in a string is found by walking there, so windows slide over short pieces.
    Each takes in the start of the next; a rest shorter than a window is then done with.
    """
    cut = F.regexp_extract_all(string, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    following = F.slice(cut, F.lit(2), F.greatest(F.lit(0), F.size(cut) - 1))
    whole = F.zip_with(cut, following, lambda a, b: F.concat(a, F.substring(F.coalesce(b, F.lit("")), 1, WINDOW - 1)))
    return F.when(F.char_length(string) > PIECE, F.filter(whole, lambda p: F.char_length(p) >= WINDOW)).otherwise(F.array(string))


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of a string."""
    return F.array_max(F.transform(_pieces(string), _highest_in_piece))


def reaches_entropy(string: Column, least: Column) -> Column:
    """Whether any window of a string has that entropy; nothing is read beyond the first piece that has."""
    return F.exists(_pieces(string), lambda p: _highest_in_piece(p) >= least)


def _highest_in_piece(string: Column) -> Column:
    first = F.substring(string, 1, WINDOW)
    count = lambda window, c: F.length(window) - F.length(F.replace(window, c, F.lit("")))
    begin = F.aggregate(
        F.array_distinct(F.split(first, "")), F.lit(0.0), lambda s, c: s + _weight(count(first, c))
    )

    def step(best: Column, i: Column) -> Column:
        window, out, new = string.substr(i, F.lit(WINDOW)), string.substr(i, F.lit(1)), string.substr(i + WINDOW, F.lit(1))
        left, came = count(window, out), count(window, new)
        change = F.when(out == new, 0.0).otherwise(
            _weight(left - 1) - _weight(left) + _weight(came + 1) - _weight(came)
        )
        now = best["now"] + change
        return F.struct(now.alias("now"), F.least(best["least"], now).alias("least"))

    steps = F.when(F.length(string) > WINDOW, F.sequence(F.lit(1), F.length(string) - WINDOW)).otherwise(
        F.array().cast("array<int>")
    )
    least = F.aggregate(steps, F.struct(begin.alias("now"), begin.alias("least")), step, lambda b: b["least"])
    size = F.least(F.length(string), F.lit(WINDOW)).cast("double")
    return F.log2(size) - least / size


def _blanked(text: Column, spans: Column) -> Column:
    """A text with blanks in place of its spans, as long as before."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(so_far: Column, s: Column) -> Column:
        between = text.substr(so_far["at"] + 1, F.greatest(F.lit(0), s["start"] - so_far["at"]))
        end = F.greatest(so_far["at"], s["end"])
        blanks = F.repeat(F.lit(" "), end - F.greatest(so_far["at"], s["start"]))
        return F.struct(end.alias("at"), F.concat(so_far["done"], between, blanks).alias("done"))

    whole = F.aggregate(spans, start, step, lambda x: F.concat(x["done"], text.substr(x["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def random_strings(text: Column, known: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Spans of strings whose entropy passes their class's limit, outside the known secrets."""

    def passes(s: Column) -> Column:
        limit = F.lit(ENTROPY_LIMITS[-1][1])
        for pattern, least in ENTROPY_LIMITS[-2::-1]:
            limit = F.when(s["found"].rlike(pattern), least).otherwise(limit)
        listed = F.lit(False)
        for pattern in allowed:
            listed = listed | s["found"].rlike(pattern)
        return F.when(listed, False).otherwise(reaches_entropy(s["found"], limit))

    return F.filter(_matches(_blanked(text, known), CANDIDATE, "entropy"), passes)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """A text with every span replaced by a mark; spans that overlap are replaced as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(so_far: Column, s: Column) -> Column:
        between = text.substr(so_far["at"] + 1, F.greatest(F.lit(0), s["start"] - so_far["at"]))
        new = F.when(s["start"] >= so_far["at"], F.concat(so_far["done"], between, F.lit(mark))).otherwise(so_far["done"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), new.alias("done"))

    whole = F.aggregate(
        spans, start, step, lambda x: F.concat(x["done"], text.substr(x["at"] + 1, F.char_length(text)))
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
