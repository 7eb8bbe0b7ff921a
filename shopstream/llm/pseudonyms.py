"""Format-preserving pseudonyms for personal data in texts.

Values are permuted within their own format by a keyed Feistel network: a card number becomes
another valid card number, a date another date.  The same value gets the same pseudonym in every
document, and different values never share one, so records stay linked without being readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import whole_text

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Where each kind of value stands in a text.  Every pattern starts and ends at a clear edge.
KINDS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]{0,63}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"(?<![\d+])(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)",
    "date": r"(?<![\d.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d)(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "address": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\d|\.\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "access_key": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "secret": r"(?<![0-9A-Za-z])(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{18,64}(?![0-9A-Za-z])",
}
#: The kinds that can start with a letter, always at the start of a word.
WORDS = "|".join(KINDS[kind] for kind in ("email", "access_key", "secret"))
#: Any kind.  The first character decides what is tried, so most letters cost one short test, not eight.
VALUES = rf"(?=[\d+(])(?:{'|'.join(KINDS.values())})|(?=[A-Za-z])(?<![A-Za-z0-9])(?:{WORDS})"
ROUNDS = 8
#: Dates from 1900-01-01 to 2100-01-01 number 150 x 487.
FIRST_DAY, DAYS = "1900-01-01", (150, 487)
DATE_FORMS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d\d\.": "dd.MM.yyyy", r"/": "dd/MM/yyyy"}
LETTERS, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"


def permuted(value: Column, left: Column | int, right: Column | int, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left`` x ``right`` - 1.

    Each round adds to one half a keyed hash of the other, modulo its size.
    """
    left, right = (F.lit(n).cast("long") if isinstance(n, int) else n for n in (left, right))

    def hashed(turn: Column, half: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("/", F.lit(key), turn, half), 256), 1, 11), 16, 10).cast("long")

    def turn(state: Column, i: Column) -> Column:
        moved = (state["a"] + hashed(i, state["b"])) % state["n"]
        return F.struct(state["b"].alias("a"), moved.alias("b"), state["m"].alias("n"), state["n"].alias("m"))

    start = F.struct(
        F.call_function("div", value, right).alias("a"), (value % right).alias("b"), left.alias("n"), right.alias("m")
    )
    # an even number of rounds brings both halves back to their places
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * s["m"] + s["b"])


def characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def permuted_text(text: Column, alphabets: list[str], key: str) -> Column:
    """A keyed permutation of the strings of one form: each character stays in its alphabet.

    Each round moves one half's characters along their alphabets, by steps that a keyed hash of
    the other half gives.  Characters outside the alphabets stay.
    """

    def moved(half: Column, turn: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), turn, other), 256)

        def step(c: Column, i: Column) -> Column:
            far = F.conv(digest.substr(i % 31 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            out = c
            for alphabet in alphabets:
                at = F.instr(F.lit(alphabet), c)
                out = F.when(at > 0, F.lit(alphabet).substr((at - 1 + far) % len(alphabet) + 1, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(characters(half), step), "")

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(text.substr(F.lit(1), half).alias("a"), text.substr(half + 1, F.length(text)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda s, i: F.struct(s["b"].alias("a"), moved(s["a"], i, s["b"]).alias("b")),
        lambda s: F.concat(s["a"], s["b"]),
    )


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits``; separators stay."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(state: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(digit, digits.substr(state["at"], F.lit(1))).otherwise(c)).alias("out"),
            (state["at"] + digit.cast("int")).alias("at"),
        )

    return F.aggregate(characters(text), start, put, lambda s: s["out"])


def luhn_sum(digits: Column, first_weight: int) -> Column:
    """The digits' sum from the right, every other one doubled; ``first_weight`` is the last digit's factor."""

    def weighed(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * F.when(i % 2 == 0, first_weight).otherwise(3 - first_weight)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(characters(F.reverse(digits)), weighed), F.lit(0), lambda a, b: a + b)


def padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def card_pseudonym(card: Column, key: str) -> Column:
    """Another number with a valid check digit; numbers without one are no cards and stay."""
    digits = digits_of(card)
    body = F.length(digits) - 1
    left = F.pow(F.lit(10), F.floor(body / 2)).cast("long")
    right = F.pow(F.lit(10), body - F.floor(body / 2)).cast("long")
    other = padded(permuted(digits.substr(F.lit(1), body).cast("long"), left, right, key), body)
    check = (10 - luhn_sum(other, 2) % 10) % 10
    return F.when(luhn_sum(digits, 1) % 10 == 0, with_digits(card, F.concat(other, check.cast("string")))).otherwise(card)


def phone_pseudonym(phone: Column, key: str) -> Column:
    """Area code and exchange keep a first digit from 2 to 9; a country code stays."""
    digits = digits_of(phone)
    own = digits.substr(F.length(digits) - 9, F.lit(10)).cast("long")
    area, exchange, line = F.call_function("div", own, F.lit(10**7)), F.call_function("div", own, F.lit(10**4)) % 1000, own % 10**4
    other = permuted((area - 200) * 8 * 10**6 + (exchange - 200) * 10**4 + line, 800, 8 * 10**6, key)
    code = F.call_function("div", other, F.lit(8 * 10**6)) + 200
    rest = other % (8 * 10**6) + 200 * 10**4
    return with_digits(phone, F.concat(digits.substr(F.lit(1), F.length(digits) - 10), padded(code, 3), padded(rest, 7)))


def date_pseudonym(date: Column, key: str) -> Column:
    """Another date in the same notation; impossible dates stay."""
    out = date
    for form, notation in DATE_FORMS.items():
        day = F.datediff(F.try_to_timestamp(date, F.lit(notation)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        other = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day.cast("long"), *DAYS, key).cast("int"))
        out = F.when(date.rlike(form), F.coalesce(F.date_format(other, notation), date)).otherwise(out)
    return out


def address_pseudonym(address: Column, key: str) -> Column:
    octets = F.split(address, r"\.")
    value = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o.cast("long"))
    other = permuted(value, 1 << 16, 1 << 16, key)
    return F.concat_ws(".", *[F.shiftright(other, n).bitwiseAND(F.lit(255)).cast("string") for n in (24, 16, 8, 0)])


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value, by its kind."""
    at = F.instr(value, "@")
    forms = {
        "email": F.concat(permuted_text(value.substr(F.lit(1), at - 1), [LETTERS, LETTERS.upper(), DIGITS], key), value.substr(at, F.length(value))),
        "phone": phone_pseudonym(value, key),
        "date": date_pseudonym(value, key),
        "social": with_digits(value, padded(permuted(digits_of(value).cast("long"), 10**4, 10**5, key), 9)),
        "address": address_pseudonym(value, key),
        "card": card_pseudonym(value, key),
        "access_key": F.concat(value.substr(1, 4), permuted_text(value.substr(5, 16), [DIGITS + LETTERS.upper()], key)),
        "secret": permuted_text(value, [HEX], key),
    }
    out = value
    for kind in reversed(KINDS):
        out = F.when(value.rlike(f"^(?:{KINDS[kind]})$"), forms[kind]).otherwise(out)
    return out


def pseudonymise(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace e-mail names, phone, card and social security numbers, dates, IP addresses and keys.

    Whoever knows ``key`` can undo the replacement, so keep it with the original data.  Adds
    ``n_replaced``, the number of values that changed.  E-mail domains and the texts around the
    values stay; numbers that fail their check and impossible dates stay too.  Null texts stay
    null; repeated rows come out alike.
    """
    added = ["n_replaced"]
    rows = df.drop(*added).withColumn("n_replaced", F.regexp_extract_all(text, F.lit(VALUES), F.lit(0)))
    rows = rows.withColumn("n_replaced", F.transform("n_replaced", lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new"))))
    around = F.split(text, VALUES, -1)
    put_back = F.array_join(F.transform(around, lambda part, i: F.concat(part, F.coalesce(F.get("n_replaced", i)["new"], F.lit("")))), "")
    changed = F.size(F.filter("n_replaced", lambda v: v["old"] != v["new"]))
    return rows.withColumn(text, F.when(F.size("n_replaced") > 0, put_back).otherwise(F.col(text))).withColumn(
        "n_replaced", F.when(F.col("n_replaced").isNull(), 0).otherwise(changed)
    )
