"""Pseudonyms for personal data and secrets, in the format of the original.

Numbers and dates that pass validation are permuted by a keyed Feistel network
within their own format: a card number becomes another valid card number, a
phone number another one with its country code and punctuation, a date another date of the same
28 years, an account number (IBAN) another valid one of its country.  Addresses of mail boxes and secrets become keyed digests.  The same
value always gets the same pseudonym, so it stays linked across documents, and
nobody without the key can tell which value it was.

Everything is an SQL expression on the row itself, so nothing is shuffled.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "orderlake.pseudonym.key"
ROUNDS = 8

_SECRET_NAME = r"(?:password|passwd|pwd|secret|token|api[_-]?key)"
# Length of an IBAN by country.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?i:" + _SECRET_NAME + r"""["']?\s{0,3}[=:]\s{0,3}["']?(?=[^\s"',;]{0,200}[0-9])[^\s"',;]{8,})""",
    "cloud_key": r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    # Names of commits aren't secret.
    "hex_key": r"(?<![A-Za-z0-9])(?<!\b[Cc]ommits?[ :/]{1,2})[0-9a-fA-F]{32,}(?![A-Za-z0-9])",
    "iban": r"(?<![0-9A-Za-z])(?:" + "|".join(
        f"(?:{names})[0-9]{{2}}(?: ?[0-9A-Z]){{{size - 4}}}" for size, names in _IBAN_COUNTRIES.items()) + r")(?![0-9A-Za-z])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?!\.?[0-9])",
    "ip6": r"(?<![0-9A-Za-z:.])(?=[a-fA-F:]{0,30}[0-9])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
           r"|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![0-9A-Za-z:])",
    "date": r"(?<![0-9A-Za-z./])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}(?:\.[0-9]{1,2}\.|/[0-9]{1,2}/)[0-9]{4})(?![./]?[0-9])"
            rf"|\b(?:{_MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}(?![0-9])|(?<![0-9])[0-9]{{1,2}} (?:{_MONTHS}) [0-9]{{4}}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,12}(?:[ .-][0-9]{2,4}){0,4}(?![0-9])"
             r"|(?<![0-9A-Za-z])(?!00[1-9]-[0-9]{2}-)00[1-9][0-9]{0,2}(?:[ .-][0-9]{2,8}){2,5}(?![0-9])"
             r"|(?<![0-9A-Za-z])\(0[0-9]{1,4}\) ?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
             r"|(?<![0-9A-Za-z])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])",
}
ANY = "|".join(PATTERNS.values())

# 28 years from 1901 on always have 10,227 days, which is 21 x 487.
_FIRST_DAY, _SPAN, _LEFT_DAYS, _RIGHT_DAYS = "1901-01-01", 10_227, 21, 487
_DATE_FORMS = {
    r"[0-9]{4}-.*": "yyyy-MM-dd", r"[0-9]{2}\.[0-9]{2}\..*": "dd.MM.yyyy", r"[0-9]+\..*": "d.M.yyyy",
    r"[0-9]{2}/[0-9]{2}/.*": "dd/MM/yyyy", r"[0-9]+/.*": "d/M/yyyy", r"[A-Z].*": "MMMM d, yyyy", r"[0-9]+ .*": "d MMMM yyyy"}
# Of these days, 6,195 have a number over 12 in their month: 105 x 59.
_LATE_LEFT, _LATE_RIGHT = 105, 59


def _digest(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, *(p.cast("string") for p in parts)), 256)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column, kind: str) -> Column:
    """A keyed permutation of the pairs (left, right) below the two sizes, as a struct l, r.

    Each round adds a digest of one half to the other, in turn, so it can be undone.
    """
    def turn(state: Column, i: Column) -> Column:
        to_left = i % 2 == 0
        half = F.when(to_left, state["r"]).otherwise(state["l"])
        noise = F.conv(F.substring(_digest(key, F.lit(kind), i, half), 1, 13), 16, 10).cast("long")
        return F.struct(
            F.when(to_left, (state["l"] + noise) % left_size).otherwise(state["l"]).alias("l"),
            F.when(to_left, state["r"]).otherwise((state["r"] + noise) % right_size).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another string of as many digits, 2 to 36."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).try_cast("long")
    out = feistel(F.substring(digits, F.lit(1), half).try_cast("long"),
                  F.substring(digits, half + 1, rest).try_cast("long"), size(half), size(rest), key, kind)
    return F.transform(F.array(out), lambda x: F.concat(
        F.lpad(x["l"].cast("string"), half, F.lit("0")), F.lpad(x["r"].cast("string"), rest, F.lit("0"))))[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced by ``digits``, in order."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, F.length(_digits(F.substring(text, F.lit(1), i + 1))), F.lit(1))
    ).otherwise(c)), "")


def _valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(found: Column, key: Column) -> Column:
    digits = _digits(found)
    moved = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    valid = F.transform(F.array(moved), lambda m: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(m, c.cast("string"))), _valid_card)[0])[0]
    return F.when(_valid_card(digits), _refill(found, valid)).otherwise(found)


def _iban_check(country: Column, account: Column) -> Column:
    """The two check digits, which make the number 1 modulo 97 with letters read as 10 to 35."""
    left = F.aggregate(
        F.regexp_extract_all(F.concat(account, country, F.lit("00")), F.lit("."), F.lit(0)), F.lit(0).cast("long"),
        lambda rest, c: F.when(c < "A", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97)
    return F.lpad((98 - left).cast("string"), 2, "0")


def _iban(found: Column, key: Column) -> Column:
    """The digits after the check number are permuted; country and letters stay."""
    plain = F.regexp_replace(found, " ", "")
    country, account = F.substring(plain, 1, 2), F.substring(plain, 5, 40)
    digits = _digits(account)
    made = F.transform(F.array(permute_digits(digits, key, "iban")), lambda m: F.transform(
        F.array(_refill(account, m)), lambda a: _refill(found, F.concat(_iban_check(country, a), m)))[0])[0]
    valid = (F.length(digits) > 1) & (_iban_check(country, account) == F.substring(plain, 3, 2))
    return F.when(valid, made).otherwise(found)


def _phone(found: Column, key: Column) -> Column:
    country = F.regexp_extract(found, r"^(?:\+|(?=00))((?:00)?[0-9]{1,3})[^0-9]", 1)
    own = F.substring(_digits(found), F.length(country) + 1, F.lit(40))
    return _refill(found, F.concat(country, permute_digits(own, key, "phone")))


def _ip(found: Column, key: Column) -> Column:
    octet = lambda i: F.split(found, r"\.")[i].try_cast("long")
    moved = feistel(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), F.lit(65536), F.lit(65536), key, "ip")
    return F.transform(F.array(moved), lambda x: F.concat_ws(
        ".", *((p / 256).cast("int").cast("string") if high else (p % 256).cast("string")
               for p in (x["l"], x["r"]) for high in (True, False))))[0]


def _ip6(found: Column, key: Column) -> Column:
    """Each hexadecimal digit becomes one of the address's keyed digest; colons stay."""
    digest = F.translate(_digest(key, F.lit("ip6"), F.lower(found)), "0", "1")  # no new leading zeros
    return F.array_join(F.transform(F.split(found, ""), lambda c, i: F.when(c == ":", c).otherwise(
        F.substring(digest, i + 1, F.lit(1)))), "")


def _social(found: Column, key: Column) -> Column:
    """Another number that can have been given out: areas 001 to 899 without 666, no part all zeros."""
    area, group, serial = (F.split(found, "-")[i].try_cast("long") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    moved = feistel(place, serial - 1, F.lit(898 * 99), F.lit(9999), key, "social")

    def written(x: Column) -> Column:
        new = F.floor(x["l"] / 99)
        return F.concat_ws("-", *(F.lpad(n.cast("string"), width, "0") for n, width in (
            (new + F.when(new >= 665, 2).otherwise(1), 3), (x["l"] % 99 + 1, 2), (x["r"] + 1, 4))))

    return F.when(valid, F.transform(F.array(moved), written)[0]).otherwise(found)


def _date(found: Column, key: Column) -> Column:
    first = F.lit(_FIRST_DAY).cast("date")
    form = F.coalesce(*(F.when(found.rlike(f"^{shape}$"), form) for shape, form in _DATE_FORMS.items()))

    def move(day: Column) -> Column:
        inside = F.pmod(day, F.lit(_SPAN))
        moved = feistel(F.floor(inside / _RIGHT_DAYS), inside % _RIGHT_DAYS, F.lit(_LEFT_DAYS), F.lit(_RIGHT_DAYS), key, "date")
        return F.date_add(first, (day - inside + moved["l"] * _RIGHT_DAYS + moved["r"]).cast("int"))

    day = F.datediff(F.try_to_timestamp(found, form).cast("date"), first)
    moved = F.when(day.between(0, 7 * _SPAN - 1), F.call_function("date_format", move(day), form)).otherwise(found)
    return F.when(found.contains("/") & day.isNull(), _month_first(found, key)).otherwise(moved)


def _month_first(found: Column, key: Column) -> Column:
    """A date whose second number is over 12 becomes another such date, so it can't be read day first either."""
    first, form = F.lit(_FIRST_DAY).cast("date"), F.when(found.rlike("^[0-9]{2}/"), "MM/dd/yyyy").otherwise("M/dd/yyyy")
    date = F.try_to_timestamp(found, form).cast("date")
    day = F.datediff(date, first)
    month = F.pmod(F.year(date) - int(_FIRST_DAY[:4]), F.lit(28)) * 12 + F.month(date)
    place = F.pmod(day, F.lit(_SPAN)) - 12 * month  # among the days over 12
    moved = feistel(F.floor(place / _LATE_RIGHT), place % _LATE_RIGHT, F.lit(_LATE_LEFT), F.lit(_LATE_RIGHT), key, "month first")

    def nth(place: Column) -> Column:
        """The day of the 28 years at a place: the last month that begins by then is near the average."""
        near = F.floor(place * 336 / (_LATE_LEFT * _LATE_RIGHT)).cast("int")
        return F.array_max(F.transform(F.sequence(near - 2, near + 2), lambda m: F.when(
            F.datediff(F.add_months(first, m), first) - 12 * m <= place, place + 12 * (m + 1))))

    inside = F.transform(F.array(moved), lambda x: nth(x["l"] * _LATE_RIGHT + x["r"]))[0]
    days = (day - F.pmod(day, F.lit(_SPAN)) + inside).cast("int")
    return F.when(day.between(0, 7 * _SPAN - 1), F.call_function("date_format", F.date_add(first, days), form)).otherwise(found)


def _secret(found: Column, key: Column) -> Column:
    """The value after the name, or all of a bare key, as a digest of the same length."""
    label = F.regexp_extract(
        found, r"""^(?i:""" + _SECRET_NAME + r"""["']?\s*[=:]\s*["']?|AKIA)""", 0)
    value = F.substring(found, F.length(label) + 1, F.length(found))
    digest = _digest(key, F.lit("secret"), value)
    made = F.rpad(digest, F.length(value), digest)
    return F.concat(label, F.when(label == "AKIA", F.upper(made)).otherwise(made))


def pseudonym(found: Column, key: Column) -> Column:
    """What replaces one match of ``ANY``; numbers and dates that aren't valid stay as they are."""
    whole = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(whole("email"), F.concat(
                F.lit("u"), F.substring(_digest(key, F.lit("email"), F.lower(found)), 1, 16), F.lit("@example.org")))
            .when(whole("secret") | whole("cloud_key") | whole("hex_key"), _secret(found, key))
            .when(whole("iban"), _iban(found, key))
            .when(whole("ip"), _ip(found, key))
            .when(whole("ip6"), _ip6(found, key))
            .when(whole("date"), _date(found, key))
            .when(whole("card"), _card(found, key))
            .when(whole("phone"), _phone(found, key))
            .otherwise(_social(found, key)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_chars`` brought in line if there is one.

    Null texts stay null, and repeated rows get equal pseudonyms.  Each match is exchanged in place; all other
    characters stay.  The key is read from a table of one row, so plans and event logs don't show it.
    """
    text = F.col("text")
    docs = docs.withColumn("__key", docs.sparkSession.createDataFrame([(key,)], "key string").scalar())
    changed = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: pseudonym(m, F.col("__key")))
    pieces = F.zip_with(F.split(text, ANY, -1), changed, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    # Every pattern needs a digit or an at sign; many texts have neither.
    out = docs.withColumn("text", F.when(text.rlike("[0-9@]"), F.array_join(pieces, "")).otherwise(text)).drop("__key")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key in the session setting ``orderlake.pseudonym.key``.

    Without one, a random key is set for this session: values stay linked within it, but not to
    tables that other sessions write.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data and secrets replaced by pseudonyms."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark))
