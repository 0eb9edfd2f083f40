"""Format-preserving pseudonyms for personal numbers, dates, addresses and credentials.

Each value is permuted by a keyed Feistel network within its own format: a card
number becomes another valid card number, a date another date. Equal values
become equal pseudonyms in all documents, so links between documents survive;
without the key they can't be turned back. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.llm.expressions import let

ROUNDS = 8

IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
SOCIAL_SECURITY = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
ISO_DATE = r"(?<![\w-])\d{4}-\d\d-\d\d(?![\w-])"
DOTTED_DATE = r"(?<![\w.])\d\d\.\d\d\.\d{4}(?!\w)"
SLASHED_DATE = r"(?<![\w/])\d\d?/\d\d?/\d{4}(?![\w/])"
PHONE = r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
OTHER_PHONE = r"(?<![\w+])\+[2-9](?:[ ./()-]{0,2}\d){7,13}(?!\w)"
CARD = r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)"
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ACCESS_KEY = r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)"
IBAN = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
IPV6 = (
    r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|[0-9A-Fa-f]{3,4}(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])"
)
CREDENTIAL = (
    r"(?i:password|passwd|pwd|token|secret|(?:api|access|private|secret)[_-]?key)(?:[_-](?:key|id|value))?"
    r"[\"']?\s{0,9}(?:[=:]\s{0,9}[\"'`]|=\s{0,9}|:\s{0,9}(?=\S{0,80}(?:\d|[a-z][A-Z]|[!@#$%^&*+/=~_]\w)))[A-Za-z0-9+/_.~!@#$%^&*=-]{7,}[A-Za-z0-9+/_~!@#$%^&*=-]"
)
"""A name that may end a longer one, such as DB_PASSWORD, and its value with or without quotation marks.

Behind a bare colon, an ordinary word is no secret.
"""

PATTERN = "|".join(
    [CREDENTIAL, IPV4, IPV6, SOCIAL_SECURITY, ISO_DATE, DOTTED_DATE, SLASHED_DATE, PHONE, OTHER_PHONE, IBAN, CARD, EMAIL, ACCESS_KEY]
)

# 400 Gregorian years from 1800 have 57,600 days up to the 12th of their month and 88,497 later ones.
FIRST_DAY, YEARS = "1800-01-01", 400
EARLY_DAYS, LATE_DAYS = (240, 240), (9, 9833)


def _digest(key: str, kind: str, turn: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn.cast("string"), other.cast("string")), 256)


def permute_pair(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (l, r) with l and r below ``sizes``."""
    rows, columns = (s if isinstance(s, Column) else F.lit(s) for s in sizes)

    def shifted(value: Column, turn: Column, other: Column, size: Column) -> Column:
        number = F.conv(F.substring(_digest(key, kind, turn, other), 1, 15), 16, 10).cast("long")
        return F.pmod(value + number, size.cast("long"))

    def turn(pair: Column, i: Column) -> Column:
        return F.when(
            i % 2 == 0,
            F.struct(shifted(pair["l"], i, pair["r"], rows).alias("l"), pair["r"].alias("r")),
        ).otherwise(F.struct(pair["l"].alias("l"), shifted(pair["r"], i, pair["l"], columns).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_letters(value: Column, key: str, kind: str) -> Column:
    """A keyed permutation of strings in which digits stay digits and letters keep their case.

    The letters up to f and those after it are two classes, so hexadecimal
    values stay hexadecimal. Other characters stay as they are.
    """

    def moved(char: Column, by: Column) -> Column:
        code, out = F.ascii(char), char
        for first, last in ("09", "af", "gz", "AF", "GZ"):
            size = ord(last) - ord(first) + 1
            moved_in_class = F.char((F.lit(ord(first)) + (code - ord(first) + by) % size).cast("long"))
            out = F.when(code.between(ord(first), ord(last)), moved_in_class).otherwise(out)
        return out

    def shifted(half: Column, digest: Column) -> Column:
        return let(
            digest,
            lambda d: F.array_join(
                F.transform(
                    F.split(half, ""),
                    lambda c, i: moved(c, F.conv(F.substr(d, i % 21 * 3 + 1, F.lit(3)), 16, 10).cast("int")),
                ),
                "",
            ),
        )

    def turn(pair: Column, i: Column) -> Column:
        return F.when(
            i % 2 == 0,
            F.struct(shifted(pair["l"], _digest(key, kind, i, pair["r"])).alias("l"), pair["r"].alias("r")),
        ).otherwise(F.struct(pair["l"].alias("l"), shifted(pair["r"], _digest(key, kind, i, pair["l"])).alias("r")))

    half = F.floor(F.char_length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda p: F.concat(p["l"], p["r"]))


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0") if isinstance(width, int) else F.lpad(number.cast("string"), width, F.lit("0"))


def _put_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, in order."""

    def put(new: Column, char: Column, i: Column) -> Column:
        nth = F.char_length(F.regexp_replace(F.substr(form, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(char.between("0", "9"), F.substr(new, nth, F.lit(1))).otherwise(char)

    return let(digits, lambda new: F.array_join(F.transform(F.split(form, ""), lambda c, i: put(new, c, i)), ""))


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum; a number is valid if it divides by ten."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0)),
        ),
        F.lit(0),
        lambda total, d: total + d,
    )


def _card(value: Column, digits: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the new check digit. Invalid numbers stay."""
    count = F.char_length(digits) - 1
    half = F.floor(count / 2).cast("int")
    pair = permute_pair(
        F.substr(digits, F.lit(1), half).cast("long"),
        F.substr(digits, half + 1, count - half).cast("long"),
        (_tens(half), _tens(count - half)),
        key,
        "card",
    )
    payload = let(pair, lambda p: F.concat(_padded(p["l"], half), _padded(p["r"], count - half)))
    number = let(payload, lambda p: F.concat(p, F.pmod(-_luhn_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(_luhn_sum(digits) % 10 == 0, _put_digits(value, number)).otherwise(value)


def _phone(value: Column, digits: Column, key: str) -> Column:
    """North American numbers: a country code stays, and valid numbers become valid ones.

    Area and exchange codes below 200 aren't assigned, but stand in texts; they
    are permuted among themselves, so that no two numbers become equal.
    """
    national, part = F.right(digits, F.lit(10)), lambda at, n: F.substr(F.right(digits, F.lit(10)), F.lit(at), F.lit(n)).cast("long")
    first = lambda code: F.when(code < 200, 0).otherwise(200)
    size = lambda code: F.when(code < 200, 200).otherwise(800)
    area, exchange = part(1, 3), part(4, 3)
    pair = permute_pair(
        area - first(area),
        (exchange - first(exchange)) * 10_000 + part(7, 4),
        (size(area), size(exchange) * 10_000),
        key,
        "phone",
    )
    new = let(pair, lambda p: F.concat(_padded(p["l"] + first(area), 3), _padded(p["r"] + first(exchange) * 10_000, 7)))
    lead = F.substr(digits, F.lit(1), F.char_length(digits) - F.char_length(national))
    return _put_digits(value, F.concat(lead, new))


def _ipv4(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    high, low = parts[0] * 256 + parts[1], parts[2] * 256 + parts[3]
    byte = lambda n, at: (F.shiftright(n, at) % 256).cast("string")
    new = let(
        permute_pair(high, low, (65_536, 65_536), key, "ipv4"),
        lambda p: F.concat_ws(".", byte(p["l"], 8), byte(p["l"], 0), byte(p["r"], 8), byte(p["r"], 0)),
    )
    return F.when(F.array_max(parts) < 256, new).otherwise(value)


def _social_security(value: Column, digits: Column, key: str) -> Column:
    area, group, serial = (F.substr(digits, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (4, 2), (6, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    index = area - 1 - F.when(area > 666, 1).otherwise(0)
    pair = permute_pair(index, (group - 1) * 9999 + serial - 1, (898, 99 * 9999), key, "ssn")
    new = let(
        pair,
        lambda p: F.concat(
            _padded(p["l"] + 1 + F.when(p["l"] >= 665, 1).otherwise(0), 3),
            _padded(F.floor(p["r"] / 9999) + 1, 2),
            _padded(p["r"] % 9999 + 1, 4),
        ),
    )
    return F.when(valid, _put_digits(value, new)).otherwise(value)


def _tens(count: Column) -> Column:
    return F.pow(F.lit(10), count).cast("long")


def _other_phone(value: Column, digits: Column, key: str) -> Column:
    """Numbers with another country code than 1: the first two digits stay, the others are permuted."""
    count = F.char_length(digits) - 2
    half = F.floor(count / 2).cast("int")
    pair = permute_pair(
        F.substr(digits, F.lit(3), half).cast("long"),
        F.substr(digits, half + 3, count - half).cast("long"),
        (_tens(half), _tens(count - half)),
        key,
        "phone abroad",
    )
    new = let(pair, lambda p: F.concat(F.left(digits, F.lit(2)), _padded(p["l"], half), _padded(p["r"], count - half)))
    return _put_digits(value, new)


def _remainder_97(text: Column) -> Column:
    """The remainder by 97 of an account number whose letters count as 10 to 35."""
    return F.aggregate(
        F.split(text, ""),
        F.lit(0),
        lambda r, c: F.when(c <= "9", r * 10 + c.cast("int")).otherwise(r * 100 + F.ascii(c) - 55) % 97,
    )


def _iban(value: Column, key: str) -> Column:
    """The account is permuted and gets new check digits; the country stays. Invalid numbers stay."""
    plain = F.regexp_replace(value, " ", "")
    country, account = F.left(plain, F.lit(2)), F.substr(plain, F.lit(5))
    valid = _remainder_97(F.concat(account, F.left(plain, F.lit(4)))) == 1
    checked = let(
        permute_letters(account, key, "iban"),
        lambda new: F.concat(country, _padded(98 - _remainder_97(F.concat(new, country, F.lit("00"))), 2), new),
    )
    at = lambda i: F.char_length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), " ", ""))
    spaced = let(
        checked,
        lambda new: F.array_join(
            F.transform(F.split(value, ""), lambda c, i: F.when(c == " ", c).otherwise(F.substr(new, at(i), F.lit(1)))), ""
        ),
    )
    return F.when(valid, spaced).otherwise(value)


def permute_day(day: Column, key: str) -> Column:
    """A keyed permutation of the dates of 400 years; others are null.

    Days up to the 12th of a month stay such days. So a date written day first
    never turns into one that reads month first, and no two dates become equal.
    """
    start = F.lit(FIRST_DAY).cast("date")
    month = (F.year(day) - int(FIRST_DAY[:4])) * 12 + F.month(day) - 1

    def early(month: Column) -> Column:
        index = month * 12 + F.dayofmonth(day) - 1
        rows, columns = EARLY_DAYS
        pair = permute_pair(F.floor(index / columns), index % columns, EARLY_DAYS, key, "early day")
        new = let(pair, lambda p: (p["l"] * columns + p["r"]).cast("int"))
        return let(new, lambda n: F.date_add(F.add_months(start, F.floor(n / 12).cast("int")), n % 12))

    def late(month: Column) -> Column:
        index = F.datediff(day, start) - 12 * (month + 1)
        rows, columns = LATE_DAYS
        pair = permute_pair(F.floor(index / columns), index % columns, LATE_DAYS, key, "late day")
        before = lambda m: F.datediff(F.add_months(start, m), start) - 12 * m
        # A month has 18.44 late days on average, so the month is known to within one.
        near = lambda n: F.greatest(F.floor(n * (YEARS * 12) / (rows * columns)).cast("int") - 1, F.lit(0))
        found = lambda n, m: m + F.when(before(m + 2) <= n, 2).when(before(m + 1) <= n, 1).otherwise(0)
        return let(
            let(pair, lambda p: (p["l"] * columns + p["r"]).cast("int")),
            lambda n: let(let(near(n), lambda m: found(n, m)), lambda m: F.date_add(start, n + 12 * (m + 1))),
        )

    inside = F.year(day).between(int(FIRST_DAY[:4]), int(FIRST_DAY[:4]) + YEARS - 1)
    return F.when(inside, let(month, lambda m: F.when(F.dayofmonth(day) <= 12, early(m)).otherwise(late(m))))


def _date(value: Column, key: str) -> Column:
    """Slashed dates are read month first if they can be; others are read day first."""
    read = lambda form: F.try_to_timestamp(value, F.lit(form)).cast("date")
    month_first = read("M/d/yyyy").isNotNull()
    day = (
        F.when(value.contains("-"), read("yyyy-MM-dd"))
        .when(value.contains("."), read("dd.MM.yyyy"))
        .otherwise(F.coalesce(read("M/d/yyyy"), read("d/M/yyyy")))
    )
    padded = value.rlike("^\\d\\d/\\d\\d/")

    def written(new: Column) -> Column:
        return (
            F.when(value.contains("-"), F.date_format(new, "yyyy-MM-dd"))
            .when(value.contains("."), F.date_format(new, "dd.MM.yyyy"))
            .when(month_first, F.when(padded, F.date_format(new, "MM/dd/yyyy")).otherwise(F.date_format(new, "M/d/yyyy")))
            .otherwise(F.when(padded, F.date_format(new, "dd/MM/yyyy")).otherwise(F.date_format(new, "d/M/yyyy")))
        )

    return F.coalesce(let(let(day, lambda d: permute_day(d, key)), written), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; values that fail their format's checks stay."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    local = F.substring_index(value, "@", 1)
    lead = F.regexp_extract(value, r"^[^=:]*[=:]\s*[\"'`]?", 0)
    secret = F.substr(value, F.char_length(lead) + 1)
    return (
        F.when(value.rlike("^[0-9A-Fa-f]*:[0-9A-Fa-f:]*$"), permute_letters(value, key, "ipv6"))
        .when(value.rlike(f"^{CREDENTIAL}$"), F.concat(lead, permute_letters(secret, key, "credential")))
        .when(value.contains("@"), F.concat(permute_letters(local, key, "email"), F.substr(value, F.char_length(local) + 1)))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_letters(F.substr(value, F.lit(5)), key, "access key")))
        .when(value.rlike("^[A-Z]"), _iban(value, key))
        .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _ipv4(value, key))
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _social_security(value, digits, key))
        .when(value.rlike(r"^(\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\2\d{4})$"), _date(value, key))
        .when(value.rlike(r"^\+[2-9]"), _other_phone(value, digits, key))
        .when(F.char_length(digits) >= 13, _card(value, digits, key))
        .otherwise(_phone(value, digits, key))
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced, and ``n_replaced``, their number.

    ``n_replaced`` takes the place of a column of that name; all other columns
    stay. Null and empty texts stay as they are, with 0. Repeated rows get equal
    texts.
    """
    found = F.coalesce(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)), F.array().cast("array<string>"))
    new = F.transform("_found_values", lambda v: pseudonym(v, key))
    marked = docs.withColumn("_found_values", found).withColumn("_new_values", new)
    gaps = F.split("text", PATTERN, -1)
    rebuilt = let(
        F.col("_new_values"),
        lambda new: F.array_join(F.transform(gaps, lambda g, i: F.concat(g, F.coalesce(F.get(new, i), F.lit("")))), ""),
    )
    changed = F.filter(F.arrays_zip("_found_values", "_new_values"), lambda v: v["_found_values"] != v["_new_values"])
    return marked.withColumns(
        {"text": F.when(F.size("_found_values") > 0, rebuilt).otherwise(F.col("text")), "n_replaced": F.size(changed)}
    ).drop("_found_values", "_new_values")
