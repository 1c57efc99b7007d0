"""Pseudonyms for personal data that keep the format of what they replace.

Card, phone and social-security numbers, IPv4 addresses and dates are checked for
validity and then permuted within all valid values of their format by a keyed
Feistel network.  A permutation maps equal values to equal pseudonyms and
different ones to different ones, so documents stay linked.  E-mail addresses and
credentials, which have no such numbering, are replaced by a keyed hash.
Everything is DataFrame code; the work on a match is done only where there is one.

The key decides all pseudonyms.  It is part of the query plan, so plans and event
logs of such a job are as secret as the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surplus_spark.llm.text import free_name

ROUNDS = 10
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
SECRET_NAME = r"""(?:\b|(?<=_))(?i:password|passwd|secret|token|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?"""
CREDENTIAL = rf"""\bAKIA[0-9A-Z]{{16}}\b|{SECRET_NAME}[^\s"',;]{{8,}}"""
DATE = r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w-]|\.\d)"
SSN = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
# With an area code and seven digits; international, 8 to 15 digits in any groups; national, 9 to 11 digits from
# 0 on in any groups; and nine digits from 6 to 9 on in groups of two or three.
PHONE = (r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3}[ .-]?\d{4}"
         r"|\+[1-9](?:[ ./()-]{0,2}\d){7,14}|0[1-9](?:[ ./-]?\d){7,9}"
         r"|[6-9]\d\d(?:(?:[ .-]\d{3}){2}|(?:[ .-]\d\d){3}))(?![\w-]|\.\d)")
IP = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
ANY = "|".join((EMAIL, CREDENTIAL, DATE, SSN, IP, CARD, PHONE))
DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
# Any 28 years from 1901 to 2096 have the same number of days, 21 x 487.
FIRST_DAY, SPAN_DAYS, LAST_YEAR = "1901-01-01", 10227, 2096


def permuted(x: Column, y: Column, a: int | Column, b: int | Column, key: str, kind: str, tweak: Column | None = None) -> Column:
    """The pair (x, y), 0 <= x < a and 0 <= y < b, permuted among all such pairs: a struct with ``x`` and ``y``."""
    a, b = (F.lit(n).cast("long") if isinstance(n, int) else n.cast("long") for n in (a, b))
    tweak = F.lit("") if tweak is None else tweak.cast("string")

    def mixed(i: Column, value: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), tweak, i.cast("string"), value.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, (s["x"] + mixed(i, s["y"])) % a).otherwise(s["x"]).alias("x"),
            F.when(even, s["y"]).otherwise((s["y"] + mixed(i, s["x"])) % b).alias("y"))

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _part(digits: Column, first: int | Column, length: int | Column) -> Column:
    return F.substr(digits, F.lit(first) if isinstance(first, int) else first, F.lit(length) if isinstance(length, int) else length)


def _padded(number: Column, length: int | Column) -> Column:
    return F.lpad(number.cast("string"), length, F.lit("0") if isinstance(length, Column) else "0")


def _with(computed: Column, use) -> Column:
    """``use`` of a computed column, which is worked out once."""
    return F.element_at(F.transform(F.array(computed), use), 1)


def _in_place(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, one by one."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(s: Column, c: Column) -> Column:
        digit = c.rlike(r"^\d$")
        return F.struct(F.concat(s["out"], F.when(digit, F.substr(digits, s["next"], F.lit(1))).otherwise(c)).alias("out"),
                        (s["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), start, put, lambda s: s["out"])


def passes_luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def card(value: Column, key: str) -> Column:
    """First digit and check-digit rule stay; numbers that fail the check are no cards and stay as they are."""
    def new(d: Column) -> Column:
        half = F.floor((F.length(d) - 2) / 2).cast("int")
        rest = F.length(d) - 2 - half
        moved = permuted(_part(d, 2, half).cast("long"), _part(d, half + 2, rest).cast("long"),
                         F.pow(F.lit(10), half), F.pow(F.lit(10), rest), key, "card", _part(d, 1, 1))
        body = _with(moved, lambda m: F.concat(_part(d, 1, 1), _padded(m["x"], half), _padded(m["y"], rest)))
        checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(body, c.cast("string"))), passes_luhn)
        return F.when(passes_luhn(d), _in_place(value, F.element_at(checked, 1))).otherwise(value)

    return _with(_digits(value), new)


def phone(value: Column, key: str) -> Column:
    """The last seven digits change; an exchange code from 200 stays one."""
    def new(d: Column) -> Column:
        ahead = F.length(d) - 7
        exchange = _part(d, ahead + 1, 3).cast("int")
        low = F.when(exchange >= 200, 200).otherwise(0)
        moved = permuted(exchange - low, _part(d, ahead + 4, 4), F.when(exchange >= 200, 800).otherwise(200), 10_000, key, "phone",
                         F.concat(_part(d, 1, ahead), low.cast("string")))
        return _with(moved, lambda m: _in_place(
            value, F.concat(_part(d, 1, ahead), _padded(m["x"] + low, 3), _padded(m["y"], 4))))

    return _with(_digits(value), new)


def social_security(value: Column, key: str) -> Column:
    """Valid numbers have an area from 001 to 899 without 666, a group from 01 and a serial from 0001."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    moved = permuted(area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key, "ssn")
    new = _with(moved, lambda m: F.concat_ws(
        "-", _padded(m["x"] + 1 + (m["x"] >= 665).cast("int"), 3),
        _padded(F.floor(m["y"] / 9999) + 1, 2), _padded(m["y"] % 9999 + 1, 4)))
    return F.when(valid, new).otherwise(value)


def ip_address(value: Column, key: str) -> Column:
    a, b, c, d = (F.split_part(value, F.lit("."), F.lit(i)).cast("int") for i in (1, 2, 3, 4))
    return _with(permuted(a * 256 + b, c * 256 + d, 65536, 65536, key, "ip"), lambda m: F.concat_ws(
        ".", *[n.cast("string") for n in (F.floor(m["x"] / 256), m["x"] % 256, F.floor(m["y"] / 256), m["y"] % 256)]))


def date(value: Column, key: str) -> Column:
    """Another day of the same 28 years; a date that doesn't exist, or outside 1901 to 2096, stays as it is."""
    def new(day: Column) -> Column:
        since = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        span, within = F.floor(since / SPAN_DAYS), since % SPAN_DAYS
        moved = permuted(F.floor(within / 487), within % 487, 21, 487, key, "date", span)
        shifted = _with(moved, lambda m: F.date_add(
            F.lit(FIRST_DAY).cast("date"), (span * SPAN_DAYS + m["x"] * 487 + m["y"]).cast("int")))
        return F.when(F.year(day).between(1901, LAST_YEAR), shifted)

    out = value
    for mark, pattern in DATE_FORMATS.items():
        day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
        out = F.when(F.contains(value, F.lit(mark)), F.coalesce(F.date_format(_with(day, new), pattern), value)).otherwise(out)
    return out


def hashed(value: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), value), 256)


def email(value: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.substring(hashed(F.lower(value), key), 1, 12), F.lit("@example.com"))


def credential(value: Column, key: str) -> Column:
    """The name in front stays; the secret becomes hexadecimal digits, for an access key after its fixed first letters."""
    name = F.regexp_extract(value, r"""^(AKIA|\w[\w-]*["']?\s*[=:]\s*["']?)""", 1)
    secret = F.substr(value, F.length(name) + 1)
    new = F.substr(F.concat(hashed(secret, key), hashed(F.concat(secret, F.lit("+")), key)), F.lit(1), F.length(secret))
    return F.concat(name, F.when(name == "AKIA", F.upper(new)).otherwise(new))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of :data:`ANY`; the value itself if it isn't valid."""
    def whole(pattern: str) -> Column:
        return value.rlike(rf"^(?:{pattern})$")

    return (F.when(whole(CREDENTIAL), credential(value, key)).when(F.contains(value, F.lit("@")), email(value, key))
            .when(whole(DATE), date(value, key)).when(whole(SSN), social_security(value, key))
            .when(whole(IP), ip_address(value, key)).when(whole(CARD), card(value, key)).otherwise(phone(value, key)))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its texts, and ``values_replaced``, how many values changed.

    All rows and columns stay.  A null text stays null.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    text = F.col(text_col)
    found, new, count = (free_name(docs, n) for n in ("found", "pseudonyms", "values_replaced"))
    may_have = text.rlike(r"[0-9@]|AKIA|(?i:password|passwd|secret|token|api[_-]?key)")
    matched = docs.withColumn(found, F.when(may_have, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))))
    named = matched.withColumn(new, F.when(F.size(found) > 0, F.transform(found, lambda v: pseudonym(v, key))))
    between = F.zip_with(F.split(text, ANY, -1), new, lambda t, v: F.concat(t, F.coalesce(v, F.lit(""))))
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda differs: differs))
    return named.select(
        *[F.when(F.col(new).isNull(), text).otherwise(F.array_join(between, "")).alias(c) if c == text_col else F.col(c)
          for c in docs.columns],
        F.when(F.col(new).isNull(), 0).otherwise(changed).alias(count))
