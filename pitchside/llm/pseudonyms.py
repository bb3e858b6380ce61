"""Pseudonyms for personal data in texts, in the format of the data.

Card and account numbers with right check digits, phone and social security numbers,
network and e-mail addresses, valid dates and keyed secrets are found in a text and permuted with
a key: digits become digits, letters letters, and everything else stays. A
card number stays a valid card number and a date a valid date. The permutation
depends on the value and the key alone, so equal values get equal pseudonyms
in all documents, and different ones stay different. What is only a way of writing
doesn't count: a phone number gets the same digits with other separators or without
its country code, an e-mail address the same letters in capitals.

The permutation is a Feistel cipher: a value is cut in halves, and in each
round one half is shifted, character by character, by a keyed digest of the
other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 4

# Whole values only: no pattern starts or ends within a longer word or number.
EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
# A password may be short and hold any sign; other short secrets need a digit, so that plain words stay.
SECRET = (
    r"(?<=(?i:password|passwd)\s{0,2}[=:]\s{0,2}[\"']?)[^\s\"'<>,;]{3,}[^\s\"'<>,;.!?)]"
    r"|(?<=(?i:token|secret|password|passwd|api[_-]?key)\s{0,2}[=:]\s{0,2}[\"']?)"
    r"(?:[A-Za-z0-9_+/-]{12,}+|(?=[A-Za-z_+/-]{0,11}[0-9])[A-Za-z0-9_+/-]{6,}+)"
    r"|(?<=(?i:bearer)\s{1,2})(?=[A-Za-z._~+/-]{0,40}[0-9])[A-Za-z0-9._~+/-]{15,}[A-Za-z0-9_~+/-]={0,2}"
)
PHONE = r"(?:\+|(?<![0-9A-Za-z+.,-])00(?=[1-9]))[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
ADDRESS = (
    r"(?<![0-9A-Za-z.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}"
    r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?!\.?[0-9A-Za-z])"
)
# In eight groups, or fewer around a double colon with at least two before it.
LONG_ADDRESS = (
    r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![0-9A-Za-z:])"
)
# A time after a date stays.
DATE = r"(?<![0-9A-Za-z/.-])(?:19|20)[0-9]{2}(?:-[01][0-9]-|/[01][0-9]/|\.[01][0-9]\.)[0-3][0-9](?=T[0-9]{2}:|(?![0-9A-Za-z/-]))"
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
WRITTEN_DATE = rf"(?<![0-9A-Za-z])(?:[1-3]?[0-9] {MONTH}|{MONTH} [1-3]?[0-9],) (?:19|20)[0-9]{{2}}(?![0-9A-Za-z])"
SOCIAL_SECURITY = r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])"
YEAR_LAST = (
    r"(?<![0-9A-Za-z./-])[0-3]?[0-9](?:\.[0-3]?[0-9]\.|/[0-3]?[0-9]/|-[0-3]?[0-9]-)(?:19|20)[0-9]{2}"
    r"(?=T[0-9]{2}:|(?![0-9A-Za-z]|[./-][0-9]))"
)
CARD = (
    r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z])"
)
IBAN = (
    r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
    r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)(?![0-9A-Za-z])"
)
# With an area code in brackets, in groups of 3, 3 and 4, or with a leading 0 and 9 to 13 digits.
NATIONAL = (
    r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\)[ .-]?[0-9]{3,4}(?:[ .-]?[0-9]{2,4}){1,2}"
    r"|[2-9][0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3} )[0-9]{4}"
    r"|0(?=(?:[ /-]?[0-9]){8,12}(?![0-9]))[1-9][0-9]{0,3}(?:[ /-][0-9]{2,8}){1,5})(?![0-9A-Za-z]|[.-][0-9])"
)
# The first group holds a value that its keyword gave away, whatever it looks like.
ANY = "|".join([EMAIL, f"({SECRET})", PHONE, ADDRESS, LONG_ADDRESS, DATE, WRITTEN_DATE, YEAR_LAST, SOCIAL_SECURITY, IBAN, CARD, NATIONAL])

# Telephone country codes: two of one digit, those of two, and otherwise three digits.
COUNTRY = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"

# Dates are numbered from the first day, and a number is a pair of digits to the base DATE_BASE.
FIRST_DAY = "1840-01-01"
DATE_BASE = 320


def _digest(key: str, turn: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on all three."""
    return F.sha2(F.concat(F.lit(f"{key}\n"), turn.cast("string"), F.lit("\n"), half).cast("binary"), 256)


def _byte(digest: Column, i: Column) -> Column:
    return F.conv(F.substring(digest, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _shifted(text: Column, digest: Column, hexadecimal: bool = False) -> Column:
    """``text`` with each ASCII digit and letter moved on within its kind, or each hexadecimal digit among those."""

    def moved(char: Column, i: Column) -> Column:
        code, by = F.ascii(char), _byte(digest, i)
        if hexadecimal:
            return F.when(char == ":", char).otherwise(F.lower(F.hex((F.conv(char, 16, 10).cast("int") + by) % 16)))
        within = lambda first, size: F.char((code - ord(first) + by) % size + ord(first))
        return (
            F.when(char.between("0", "9"), within("0", 10))
            .when(char.between("a", "z") & (code < 128), within("a", 26))
            .when(char.between("A", "Z") & (code < 128), within("A", 26))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permuted(value: Column, key: str, hexadecimal: bool = False) -> Column:
    """A value with its digits and letters permuted, whatever else it holds left in place."""
    half = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(
        F.substring(value, F.lit(1), half).alias("left"), F.substring(value, half + 1, F.length(value)).alias("right")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        halves,
        lambda s, turn: F.struct(
            s["right"].alias("left"), _shifted(s["left"], _digest(key, turn, s["right"]), hexadecimal).alias("right")
        ),
        lambda s: F.concat(s["left"], s["right"]),
    )


def _phone(value: Column, key: str) -> Column:
    """The digits after country code and leading zeros are permuted, and put where digits were."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    abroad = value.startswith("+") | digits.startswith("00")
    kept = F.when(abroad, F.regexp_extract(digits, f"^(?:00)?(?:{COUNTRY})", 0)).otherwise(F.regexp_extract(digits, "^0*", 0))
    new = F.concat(kept, permuted(F.substring(digits, F.length(kept) + 1, F.length(digits)), key))
    place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(
        F.transform(F.split(value, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(new, place(i), F.lit(1))).otherwise(c)), ""
    )


def _email(value: Column, key: str) -> Column:
    """Capitals and small letters get the same letters, each in its own case."""
    new = F.split(permuted(F.lower(value), key), "")
    return F.array_join(F.zip_with(F.split(value, ""), new, lambda c, n: F.when(c == F.lower(c), n).otherwise(F.upper(n))), "")


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted, and the last is the one that makes the number valid again.

    Groups stay as they are, and a number gets the same digits with and without them.
    """
    digits, gap = F.regexp_replace(value, "[ -]", ""), F.regexp_extract(value, "[ -]", 0)
    body = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    valid = lambda digit: F.call_function("luhn_check", F.concat(body, digit))
    number = F.concat(body, F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), valid)[0])
    short = F.regexp_replace(number, F.lit("^(.{4})(.{6})"), F.concat(F.lit("$1"), gap, F.lit("$2"), gap))
    return F.when(gap == "", number).when(F.length(number) < 16, short).otherwise(F.regexp_replace(number, F.lit("(.{4})(?=.)"), F.concat(F.lit("$1"), gap)))


def _address(value: Column, key: str) -> Column:
    """Two numbers are shifted at a time, each among those of 0 to 255 with as many digits."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    text = lambda pair: F.array_join(pair, ".")
    within = lambda x, by, first, after: (x - first + by) % (after - first) + first
    moved = lambda x, by: F.when(x < 10, within(x, by, 0, 10)).when(x < 100, within(x, by, 10, 100)).otherwise(
        within(x, by, 100, 256)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(F.slice(parts, 1, 2).alias("left"), F.slice(parts, 3, 2).alias("right")),
        lambda s, turn: F.struct(
            s["right"].alias("left"),
            F.transform(s["left"], lambda x, i: moved(x, _byte(_digest(key, turn, text(s["right"])), i))).alias("right"),
        ),
        lambda s: text(F.concat(s["left"], s["right"])),
    )


def _date(value: Column, key: str) -> Column:
    """The day's number is permuted among the 102,400 days from FIRST_DAY on."""
    number = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    by = lambda turn, half: F.conv(F.substring(_digest(key, turn, half.cast("string")), 1, 8), 16, 10).cast("long")
    day = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(F.floor(number / DATE_BASE).cast("long").alias("left"), (number % DATE_BASE).cast("long").alias("right")),
        lambda s, turn: F.struct(s["right"].alias("left"), ((s["left"] + by(turn, s["right"])) % DATE_BASE).alias("right")),
        lambda s: (s["left"] * DATE_BASE + s["right"]).cast("int"),
    )
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day).cast("string")


def _year_first(value: Column, key: str) -> Column:
    return F.replace(_date(F.translate(value, "/.", "--"), key), F.lit("-"), F.substring(value, 5, 1))


def _written_date(value: Column, key: str) -> Column:
    layout = F.when(value.rlike("^[0-9]"), "d MMMM yyyy").otherwise("MMMM d, yyyy")
    day = _date(F.date_format(F.try_to_timestamp(value, layout), "yyyy-MM-dd"), key).cast("date")
    return F.when(value.rlike("^[0-9]"), F.date_format(day, "d MMMM yyyy")).otherwise(F.date_format(day, "MMMM d, yyyy"))


def _year_last(value: Column, key: str) -> Column:
    """A date with two digits for day and month stays one, in the same order; others keep their digits' places only.

    With slashes the month comes first if it can, otherwise the day.
    """
    first, second, year, gap = (F.substring(value, a, n) for a, n in ((1, 2), (4, 2), (7, 4), (3, 1)))
    day_first = F.when(gap == "/", first > "12").otherwise(second <= "12")
    day, month = F.when(day_first, first).otherwise(second), F.when(day_first, second).otherwise(first)
    new = _date(F.concat_ws("-", year, month, day), key)
    new_day, new_month = F.substring(new, 9, 2), F.substring(new, 6, 2)
    ordered = F.when(day_first, F.concat(new_day, gap, new_month)).otherwise(F.concat(new_month, gap, new_day))
    return F.when(F.length(value) < 10, permuted(value, key)).otherwise(F.concat(ordered, gap, F.substring(new, 1, 4)))


def _rest(account: Column) -> Column:
    """What an account number, its first four characters moved to the end, leaves when divided by 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    add = lambda rest, c: F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: add(rest, c).cast("int"))


def _iban(value: Column, key: str) -> Column:
    """The country stays, the account is permuted and gets its right check digits; null if they were wrong."""
    account = F.regexp_replace(value, " ", "")
    country, body = F.substring(account, 1, 2), permuted(F.substring(account, F.lit(5), F.length(account)), key)
    check = F.lpad((98 - _rest(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0")
    number = F.concat(country, check, body)
    spaced = F.when(value.contains(" "), F.regexp_replace(number, "(.{4})(?=.)", "$1 ")).otherwise(number)
    return F.when(_rest(account) == 1, spaced)


def _pseudonym(value: Column, key: str) -> Column:
    """What replaces a value that ANY has found; the value itself if it turns out invalid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(whole(PHONE) | whole(NATIONAL), _phone(value, key))
        .when(whole(LONG_ADDRESS), permuted(F.lower(value), key, hexadecimal=True))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), F.coalesce(_year_first(value, key), value))
        .when(whole(WRITTEN_DATE), F.coalesce(_written_date(value, key), value))
        .when(whole(YEAR_LAST), F.coalesce(_year_last(value, key), value))
        .when(whole(IBAN), F.coalesce(_iban(value, key), value))
        .when(whole(CARD), F.when(F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")), _card(value, key)).otherwise(value))
        .otherwise(permuted(value, key))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with personal data replaced by pseudonyms; null for null.

    Keep ``key`` secret: who has it can find the values again. Texts without
    any such value, empty ones included, come back unchanged.
    """
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(ANY), 0),
        F.regexp_extract_all(text, F.lit(ANY), 1),
        lambda value, secret: F.when(secret != "", permuted(value, key)).otherwise(_pseudonym(value, key)),
    )
    between = F.split(text, ANY, -1)
    whole = F.zip_with(between, found, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike("[0-9@=:]"), F.array_join(whole, "")).otherwise(text)
