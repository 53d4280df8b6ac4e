"""Replace personal data with keyed pseudonyms of the same format.

A value is read as digits in mixed radices, and an alternating Feistel network permutes them, as in
Bellare, Ristenpart, Rogaway and Stegers, "Format-Preserving Encryption" (SAC 2009). Equal values
get equal pseudonyms in every document without any table or shuffle, different values never share
one, and the key turns them back. All of it runs in built-in expressions.

This is pseudonymisation, not anonymisation, and not a certified cipher. The key is part of the
query plan, so keep plans and event logs as private as the key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.functions.numbers import to_column, integer_divide
from shoplens.llm.expressions import interleave, let

_FEISTEL_ROUNDS = 10

# The first day of one 400-year cycle of the calendar, and two factors of its 146,097 days.
_FIRST_DAY = date(1800, 1, 1)
_DAY_RADICES = [189, 773]
# Its months, and two factors of its 88,497 days that come after the twelfth of their month.
_MONTHS, _LATE_DAY_RADICES = 4_800, [9, 9_833]

_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# The countries whose international bank account numbers have each length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "AD|CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}

# The first and last character of each alphabet within which letters and digits are permuted.
_ALPHABETS = ("09", "az", "AZ", "àö", "ÀÖ", "øþ", "ØÞ", "ая", "АЯ", "가힣", "一龥")

# Takes digits and their radices, and returns the permuted digits.
Cipher = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """How a kind of value is spelt. ``rewrite`` gives its pseudonym, or null if it is not valid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Cipher], Column]


def _feistel_permute(
    digits: Column, radices: Column, key: str, kind: str, reverse: bool
) -> Column:
    """Even and odd places take turns: a keyed hash of one half is added to the other."""
    rounds = list(range(_FEISTEL_ROUNDS))

    def permute(radices: Column) -> Column:
        def one_round(state: Column, number: Column) -> Column:
            resting = F.filter(state, lambda _, place: (place + number) % 2 == 1)
            parts = [part.cast("string") for part in (number, radices, resting)]
            secret = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *parts), 384)

            def shift(secret: Column, digit: Column, place: Column) -> Column:
                step = F.pmod(F.xxhash64(secret, place), radices[place]).cast("int")
                moved = F.pmod(
                    digit - step if reverse else digit + step, radices[place]
                )
                return F.when((place + number) % 2 == 0, moved).otherwise(digit)

            return let(
                secret, lambda it: F.transform(state, lambda d, at: shift(it, d, at))
            )

        order = F.lit(rounds[::-1] if reverse else rounds)
        return F.aggregate(order, digits.cast("array<int>"), one_round)

    return let(radices, permute)


def _extract_integers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _permute_digits(digits: Column, kept: Column | int, cipher: Cipher) -> Column:
    """The digits with all but the first ``kept`` permuted."""
    count = F.size(digits) - kept
    permuted = cipher(
        F.slice(digits, F.lit(kept) + 1, count), F.array_repeat(F.lit(10), count)
    )
    return F.concat(F.slice(digits, 1, F.lit(kept)), permuted)


def _append_luhn_digit(digits: Column) -> Column:
    twice = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits), lambda d, at: F.when(at % 2 == 0, twice[d]).otherwise(d)
    )
    return F.array_append(
        digits, F.pmod(-F.aggregate(terms, F.lit(0), lambda a, b: a + b), 10)
    )


def _pseudonymise_card(value: Column, cipher: Cipher) -> Column:
    """The first digit, which tells the network, stays; the check digit is valid again."""

    def rewrite(digits: Column) -> Column:
        body = F.slice(digits, 1, F.size(digits) - 1)
        renewed = let(_permute_digits(body, 1, cipher), _append_luhn_digit)
        return F.when(
            _append_luhn_digit(body) == digits,
            interleave(F.split(value, r"\d"), renewed),
        )

    return let(_extract_integers(value), rewrite)


def _pseudonymise_phone(value: Column, cipher: Cipher) -> Column:
    """A North American number is its last ten digits; any other keeps its first two."""

    def rewrite(digits: Column) -> Column:
        kept = F.when(value.rlike(r"^\+[2-9]"), 2).otherwise(F.size(digits) - 10)
        return interleave(F.split(value, r"\d"), _permute_digits(digits, kept, cipher))

    return let(_extract_integers(value), rewrite)


def _pseudonymise_ssn(value: Column, cipher: Cipher) -> Column:
    """No part is zero, and areas 666 and 900 to 999 are never issued."""

    def spell(ranks: Column) -> Column:
        area = ranks[0] + F.when(ranks[0] < 665, 1).otherwise(2)
        return F.format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    def rewrite(parts: Column) -> Column:
        valid = (F.array_min(parts) > 0) & (parts[0] != 666) & (parts[0] < 900)
        area = parts[0] - F.when(parts[0] < 666, 1).otherwise(2)
        ranks = F.array(area, parts[1] - 1, parts[2] - 1)
        return F.when(valid, let(cipher(ranks, F.lit([898, 99, 9999])), spell))

    return let(_extract_integers(value, r"\d+"), rewrite)


def _pseudonymise_ip_address(value: Column, cipher: Cipher) -> Column:
    """Leading zeros are not kept."""

    def rewrite(octets: Column) -> Column:
        permuted = cipher(octets, F.lit([256] * 4)).cast("array<string>")
        return F.when(F.array_max(octets) < 256, F.array_join(permuted, "."))

    return let(_extract_integers(value, r"\d+"), rewrite)


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    """The number whose check digits make it 1 modulo 97, with letters read as 10 to 35."""

    def absorb(rest: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (rest * F.when(number < 10, 10).otherwise(100) + number) % 97

    characters = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit("."), 0
    )
    check = F.format_string("%02d", 98 - F.aggregate(characters, F.lit(0), absorb))
    return F.concat(country, check, account)


def _pseudonymise_iban(value: Column, cipher: Cipher) -> Column:
    """The country stays, and the two check digits are valid again; national ones are not."""

    def rewrite(compact: Column) -> Column:
        country = F.left(compact, F.lit(2))
        account = F.substr(compact, F.lit(5))
        renewed = let(
            _permute_characters(account, cipher),
            lambda it: _with_iban_check_digits(country, it),
        )
        spaced = interleave(
            F.split(value, r"\w"), F.regexp_extract_all(renewed, F.lit("."), 0)
        )
        return F.when(_with_iban_check_digits(country, account) == compact, spaced)

    return let(F.replace(value, F.lit(" ")), rewrite)


def _permute_date(
    day: Column, cipher: Cipher, spell: Callable[[Column], Column]
) -> Column:
    """The spelt pseudonym of a day of the years 1800 to 2199; null for any other."""
    first_day = F.lit(_FIRST_DAY.isoformat()).cast("date")
    high, low = _DAY_RADICES

    def rewrite(number: Column) -> Column:
        permuted = cipher(
            F.array(integer_divide(number, low), number % low), F.lit(_DAY_RADICES)
        )
        spelt = let(
            permuted, lambda it: spell(F.date_add(first_day, it[0] * low + it[1]))
        )
        return F.when(number.between(0, high * low - 1), spelt)

    return let(F.datediff(day, first_day), rewrite)


def _pseudonymise_numeric_date(order: str, value: Column, cipher: Cipher) -> Column:
    """A date in numbers, with its year, month and day written in the given order."""
    written = F.split(value, r"\D")
    day = F.concat_ws("-", *[written[order.index(part)] for part in "ymd"]).try_cast(
        "date"
    )

    def spell(moved: Column) -> Column:
        parts = [
            F.split(moved.cast("string"), "-")["ymd".index(part)] for part in order
        ]
        return interleave(F.split(value, r"\d+"), F.array(*parts))

    return _permute_date(day, cipher, spell)


def _pseudonymise_named_month_date(order: str, value: Column, cipher: Cipher) -> Column:
    """A date with the English name of its month. A leading zero of the day is not kept."""
    names = F.lit(_MONTH_NAMES)
    written = F.split(value, r"\W+")
    year, name, day = (written[order.index(part)] for part in "ymd")

    def spell(moved: Column) -> Column:
        parts = {
            "y": F.year(moved),
            "m": names[F.month(moved) - 1],
            "d": F.dayofmonth(moved),
        }
        fillings = F.array(*[parts[part].cast("string") for part in order])
        return interleave(F.split(value, r"\w+"), fillings)

    numeric = F.concat_ws("-", year, F.array_position(names, name), day)
    return _permute_date(numeric.try_cast("date"), cipher, spell)


def _pseudonymise_day_first_date(value: Column, cipher: Cipher) -> Column:
    """A date like 25/12/1990, which only its day above 12 shows to be written day first.

    Its pseudonym must show that too, so such days are permuted among themselves. They stay linked
    with each other, but not with other spellings of the same day.
    """
    day = F.array_join(F.reverse(F.split(value, "/")), "-").try_cast("date")
    first_day = F.lit(_FIRST_DAY.isoformat()).cast("date")
    high, low = _LATE_DAY_RADICES

    def rank(late_day: Column) -> Column:
        months_begun = (F.year(late_day) - _FIRST_DAY.year) * 12 + F.month(late_day)
        return F.datediff(late_day, first_day) - 12 * months_begun

    def spell(digits: Column) -> Column:
        number = digits[0] * low + digits[1]
        fewest = integer_divide(number * _MONTHS, high * low).cast("int")
        near = F.array(
            *[F.date_add(first_day, number + 12 * (fewest + n)) for n in range(3)]
        )
        moved = F.filter(
            near, lambda it: (rank(it) == number) & (F.dayofmonth(it) > 12)
        )[0]
        return F.array_join(F.reverse(F.split(moved.cast("string"), "-")), "/")

    def rewrite(number: Column) -> Column:
        permuted = cipher(
            F.array(integer_divide(number, low), number % low), F.lit(_LATE_DAY_RADICES)
        )
        return F.when(number.between(0, high * low - 1), let(permuted, spell))

    return let(rank(day), rewrite)


def _permute_characters(value: Column, cipher: Cipher) -> Column:
    """Each character moves within its alphabet, so it keeps its case; those of none stay."""

    def locate(character: Column) -> Column:
        code = F.ascii(character)
        alphabet = F.array(code, F.lit(1))
        for first, last in (map(ord, ends) for ends in _ALPHABETS):
            own = F.lit([first, last - first + 1])
            alphabet = F.when(code.between(first, last), own).otherwise(alphabet)
        return F.struct(
            character.alias("text"), code.alias("code"), alphabet.alias("alphabet")
        )

    def spell(old: Column, digit: Column) -> Column:
        code = F.lpad(F.hex(old["alphabet"][0] + digit), 4, "0")
        new = F.decode(F.unhex(code), "UTF-16BE")
        return F.when(old["alphabet"][1] > 1, new).otherwise(old["text"])

    def rewrite(characters: Column) -> Column:
        digits = F.transform(characters, lambda it: it["code"] - it["alphabet"][0])
        radices = F.transform(characters, lambda it: it["alphabet"][1])
        return F.array_join(F.zip_with(characters, cipher(digits, radices), spell), "")

    return let(F.transform(F.regexp_extract_all(value, F.lit("."), 0), locate), rewrite)


def _pseudonymise_email(value: Column, cipher: Cipher) -> Column:
    """The top-level domain stays."""
    renewed = _permute_characters(F.regexp_replace(value, r"\.[^.]+$", ""), cipher)
    return F.concat_ws(".", renewed, F.substring_index(value, ".", -1))


_EMAIL_FORMAT = PiiFormat(
    "email",
    r"[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    _pseudonymise_email,
)
_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_MONTH_PATTERN = f"(?:{'|'.join(_MONTH_NAMES)})"
# Four digits after a day and a month are no year if they begin a card number or another date.
_YEAR_PATTERN = r"(?:1[89]|2[01])\d\d(?![/-]\d| \d{4})"
_NUMBER_FORMATS = (
    PiiFormat(
        "card",
        r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+1\d{10}|\+[2-9](?:[ .-]?\d){7,14}",
        _pseudonymise_phone,
    ),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _pseudonymise_ssn),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    PiiFormat(
        "date",
        r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}",
        partial(_pseudonymise_numeric_date, "ymd"),
    ),
    PiiFormat(
        "date", r"\d{2}\.\d{2}\.\d{4}", partial(_pseudonymise_numeric_date, "dmy")
    ),
    PiiFormat(
        "date",
        r"(?:0\d|1[0-2])/\d{2}/\d{4}",
        partial(_pseudonymise_numeric_date, "mdy"),
    ),
    PiiFormat("date", r"(?:1[3-9]|[23]\d)/\d{2}/\d{4}", _pseudonymise_day_first_date),
    PiiFormat(
        "date",
        rf"\d\d? {_MONTH_PATTERN},? {_YEAR_PATTERN}",
        partial(_pseudonymise_named_month_date, "dmy"),
    ),
    PiiFormat(
        "date",
        rf"{_MONTH_PATTERN} \d\d?,? {_YEAR_PATTERN}",
        partial(_pseudonymise_named_month_date, "mdy"),
    ),
    PiiFormat("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})", _pseudonymise_iban),
)
KINDS = tuple(dict.fromkeys(form.kind for form in (_EMAIL_FORMAT, *_NUMBER_FORMATS)))

# A number is no part of a word or of a longer dotted number; a date may have a time attached.
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}._%+-]){_EMAIL_FORMAT.pattern}|(?=[\dA-Z+(])(?<!\w|\d\.)"
    rf"(?:{'|'.join(form.pattern for form in _NUMBER_FORMATS)})(?:(?=T\d\d:)|(?!\w|\.\d))"
)


def pseudonymise_text(text: Column | str, key: str, reverse: bool = False) -> Column:
    """A struct of the ``text`` with pseudonyms, and the ``kinds`` of the values replaced in turn.

    Look-alikes stay: a card number that fails the Luhn check, an octet above 255, a day that no
    calendar has. A null text stays null and has no kinds. ``reverse`` restores the values.
    """
    require(bool(key), "the key must not be empty")
    text = to_column(text)

    def replace(value: Column) -> Column:
        outcome = F.lit(None)
        for form in (_EMAIL_FORMAT, *_NUMBER_FORMATS):
            cipher = partial(_feistel_permute, key=key, kind=form.kind, reverse=reverse)
            own = F.struct(
                F.lit(form.kind).alias("kind"), form.rewrite(value, cipher).alias("new")
            )
            outcome = F.when(value.rlike(f"^(?:{form.pattern})$"), own).otherwise(
                outcome
            )
        return outcome

    def rewrite(values: Column) -> Column:
        def assemble(outcomes: Column) -> Column:
            fillings = F.zip_with(
                outcomes, values, lambda it, old: F.coalesce(it["new"], old)
            )
            gaps = F.when(
                F.size(values) > 0, F.split(text, _CANDIDATE_PATTERN)
            ).otherwise(F.array(text))
            kinds = F.filter(outcomes, lambda it: it["new"].isNotNull())["kind"]
            return F.struct(
                interleave(gaps, fillings).alias("text"), kinds.alias("kinds")
            )

        return let(F.transform(values, replace), assemble)

    rewritten = let(F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0), rewrite)
    untouched = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    return F.when(text.rlike("[0-9@]"), rewritten).otherwise(untouched)


def pseudonymise(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Per row, null and repeated ones included: ``doc_id`` and the fields of ``pseudonymised``."""
    require_columns(docs, "doc_id", "text")
    originals = docs.select("doc_id", F.col("text").alias("original"))
    return originals.select(
        "doc_id", F.inline(F.array(pseudonymise_text("original", key, reverse)))
    )
