"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates are validated and then permuted within their format by a keyed Feistel
network, so a card number stays a valid card number and a date stays a date, different
values stay different, and equal values stay equal in all documents. E-mail addresses and
credentials get keyed hashes in their own shape. Everything is built from Spark's column
functions, and texts without a find pass through unchanged.

Kinds: card numbers (13 to 19 digits with a right check digit), phone numbers with a country
code or an area code, US social security numbers, IPv4 addresses, calendar dates from 1900 to
mid 2079, e-mail addresses, access key ids, and values given to ``password`` or ``token``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ACCESS_KEY = r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b"
SECRET = r"(?i:\b(?:password|passwd|secret|token|api_key)\b\s?[=:]\s?\"?)[A-Za-z0-9+/_-]{8,}"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\d/-])"
SSN = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
#: A card ends where a number of another kind begins.
OTHER = rf"[ -](?:{DATE}|{SSN}|{PHONE})"
#: Groups of four digits, with a last group of three for cards of 19 digits. Several cards can follow each other.
FOURS = rf"\d{{4}}(?:(?!{OTHER})[ -]\d{{4}}(?!\d)){{3,}}+(?:(?!{OTHER})[ -]\d{{3}}(?!\d))?"
USUAL = rf"(?:\d{{13,19}}(?!\d)|{FOURS}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}(?!\d))"
CARD = rf"(?<!\d)(?<!\d\.)(?:{USUAL}|\d(?:(?!{OTHER}|[ -]{USUAL})[ -]?\d){{12,18}}(?!\d))"
#: One expression for all kinds; the first kind that fits at a place is taken.
ANY = "|".join([EMAIL, ACCESS_KEY, SECRET, IPV4, DATE, SSN, PHONE, CARD])
ROUNDS = 8


def _hashed(key: str, *parts: Column | str) -> Column:
    """Hex digits of a keyed SHA-256."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]), 256)


def feistel(key: str, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Permute pairs below (left_size, right_size): eight rounds, each adding a keyed hash of one half to the other."""
    mask = lambda i, half: F.conv(F.substring(_hashed(key, kind, i, half, left_size, right_size), 1, 15), 16, 10).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        odd = i % 2 == 1
        return F.struct(F.when(odd, (a + mask(i, b)) % left_size).otherwise(a).alias("a"),
                        F.when(odd, b).otherwise((b + mask(i, a)) % right_size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 30)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda d: F.pow(F.lit(10), d).cast("long")
    pair = feistel(key, kind, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half), size(half), size(n - half))
    return _let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), n - half, "0")))


def _laid_out(layout: Column, digits: Column) -> Column:
    """Write ``digits`` over the digits of ``layout``, from the left."""
    at = lambda i: F.length(_digits(F.substring(layout, F.lit(1), i + 1)))
    chars = F.transform(F.split(layout, ""), lambda c, i: F.when(c.rlike(r"^\d$"), F.substring(digits, at(i), F.lit(1))).otherwise(c))
    return F.array_join(chars, "")


def _card(key: str, m: Column) -> Column:
    def change(digits: Column) -> Column:
        body = _permuted_digits(key, "card", F.substring(digits, F.lit(1), F.length(digits) - 1))
        checked = lambda b: F.element_at(F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(b, c.cast("string"))),
            lambda number: F.call_function("luhn_check", number)), 1)
        return F.when(F.call_function("luhn_check", digits), _laid_out(m, _let(body, checked))).otherwise(m)

    return _let(_digits(m), change)


def _cards_in_fours(key: str, m: Column) -> Column:
    """Replace the cards in a row of four-digit groups, where other numbers may stand before and after them."""
    def change(groups: Column) -> Column:
        def turn(done: Column, i: Column) -> Column:
            part = lambda n, at=i: F.array_join(F.slice(groups, at, n), "")
            fits = lambda n, digits, at=i: (F.length(_digits(part(n, at))) == digits) & F.call_function("luhn_check", _digits(part(n, at)))
            # Issuers' numbers begin at 2221, so a smaller group, such as a year, gives way to a card after it.
            before = (F.element_at(groups, i) < "2221") & fits(4, 16, i + 1)
            found = lambda n: F.struct(F.concat(done["text"], _card(key, part(n))).alias("text"), (i + n).alias("next"))
            return (F.when(i < done["next"], done).when(fits(4, 16) & ~before, found(4)).when(fits(5, 19) & ~before, found(5))
                    .otherwise(F.struct(F.concat(done["text"], F.element_at(groups, i)).alias("text"), (i + 1).alias("next"))))

        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, turn, lambda done: done["text"])

    return _let(F.regexp_extract_all(m, F.lit(r"\d+[ -]?"), F.lit(0)), change)


def _phone(key: str, m: Column) -> Column:
    country = F.regexp_extract(m, r"^\+\d{1,3}(?=\D)", 0)
    rest = F.substring(m, F.length(country) + 1, F.length(m))
    return F.concat(country, _laid_out(rest, _permuted_digits(key, "phone", _digits(rest))))


def _ipv4(key: str, m: Column) -> Column:
    def change(p: Column) -> Column:
        part = lambda i: F.element_at(p, i).cast("long")
        pair = feistel(key, "ipv4", part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536))
        return _let(pair, lambda q: F.concat_ws(".", *[x.cast("string") for h in (q["a"], q["b"]) for x in (F.floor(h / 256), h % 256)]))

    return _let(F.split(m, r"\."), change)


def _date(key: str, m: Column) -> Column:
    """Permute the 65,536 days from 1900-01-01; other days and impossible dates stay."""
    def in_format(pattern: str) -> Column:
        def change(day: Column) -> Column:
            pair = feistel(key, "date", F.floor(day / 256), day % 256, F.lit(256), F.lit(256))
            moved = _let(pair, lambda q: F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), (q["a"] * 256 + q["b"]).cast("int")), pattern))
            return F.when((day >= 0) & (day < 65536), moved)

        return _let(F.datediff(F.try_to_timestamp(m, F.lit(pattern)).cast("date"), F.lit("1900-01-01").cast("date")), change)

    short = F.length(m) < 10
    slashed = F.when(short, F.coalesce(in_format("d/M/yyyy"), in_format("M/d/yyyy"))).otherwise(
        F.coalesce(in_format("dd/MM/yyyy"), in_format("MM/dd/yyyy")))
    dotted = F.when(short, in_format("d.M.yyyy")).otherwise(in_format("dd.MM.yyyy"))
    return F.coalesce(F.when(m.contains("-"), in_format("yyyy-MM-dd")).when(m.contains("/"), slashed).otherwise(dotted), m)


def pseudonym(key: str, m: Column) -> Column:
    """The pseudonym of one find; finds that fail their validation stay as they are."""
    whole = lambda pattern: m.rlike(f"^(?:{pattern})$")
    email = _let(_hashed(key, "email", F.lower(m)), lambda h: F.concat(
        F.lit("user-"), F.substring(h, 1, 12), F.lit("@mail-"), F.substring(h, 13, 8), F.lit(".example")))
    access = F.concat(F.substring(m, 1, 4), F.upper(F.substring(_hashed(key, "access key", m), 1, 16)))
    label = F.regexp_extract(m, r"^(?i:\w+\s?[=:]\s?\"?)", 0)
    value = F.substring(m, F.length(label) + 1, F.length(m))
    secret = F.concat(label, F.substring(F.repeat(_hashed(key, "secret", value), F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value)))
    return (
        F.when(m.contains("@"), email).when(whole(ACCESS_KEY), access).when(m.rlike("^[A-Za-z]"), secret)
        .when(whole(IPV4), _ipv4(key, m)).when(whole(DATE), _date(key, m))
        .when(whole(SSN), _laid_out(m, _permuted_digits(key, "ssn", _digits(m))))
        .when(whole(PHONE), _phone(key, m)).when(whole(FOURS), _cards_in_fours(key, m)).otherwise(_card(key, m))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every find replaced; null stays null."""
    finds = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: pseudonym(key, m))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, finds, lambda gap, found: F.array(gap, found))), "")
    return F.when(text.rlike(r"[0-9@]|(?i:password|passwd|secret|token|api_key)") & text.rlike(ANY), joined).otherwise(text)


def pseudonymise(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace personal data in one text column and keep all other columns as they are."""
    return documents.withColumn(column, pseudonymised(F.col(column), key))


def documents_without_personal_data(spark: SparkSession, sf_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with pseudonyms; ``changed`` tells which texts held personal data."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return documents.select("doc_id", pseudonymised(F.col("text"), key).alias("clean"), "text").select(
        "doc_id", F.col("clean").alias("text"), (~F.col("clean").eqNullSafe(F.col("text"))).alias("changed"))
