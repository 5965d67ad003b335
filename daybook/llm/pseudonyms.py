"""Format-preserving pseudonyms for personal numbers, dates and names in addresses.

Each value found is checked (card checksum, octet range, calendar date, ...) and
then replaced by another valid value of the same format. The replacement is a
keyed Feistel permutation of all values of that format, so equal values get equal
pseudonyms in every document, different values stay different, and the holder of
the key can reverse the mapping. All of it is built from Spark SQL functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
COUNTRY = r"(?<![\d.+-])(?:\+1[ .-]?|1[ .-])"
PHONE = (rf"(?:(?:{COUNTRY}|(?<![\d.+-]))\d{{3}}[ .-]|(?:{COUNTRY})?\(\d{{3}}\) ?)\d{{3}}[ .-]\d{{4}}(?![\d-]|\.\d)"
         r"|(?<![\dA-Za-z.,_/=+-])(?:\+1)?[2-9]\d{2}[2-9]\d{6}(?![\dA-Za-z_/-]|[.,]\d)")
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4})(?![\d-]|\.\d)"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
CARD = r"(?<![\dA-Za-z])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\dA-Za-z])"
CREDENTIAL = (r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"
              r"|(?i:password|passwd|secret|token|api_key) ?[=:] ?[\"']?[A-Za-z0-9+/_-]{8,})")
CREDENTIAL_LEAD = r"^(?:AKIA|[A-Za-z_]+ ?[=:] ?[\"']?)"
ANY = "|".join([EMAIL, PHONE, SOCIAL, DATE, ADDRESS, CREDENTIAL, CARD])


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is evaluated once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _number(secret: str, kind: str, value: str, left: int, right: int, sign: int) -> str:
    """Permutation of 0 .. left * right - 1."""
    order = "i" if sign > 0 else f"{ROUNDS - 1} - i"
    noise = (f"cast(conv(substr(sha2(concat_ws('|', {_text(secret)}, '{kind}', {order}, %s), 256), 1, 14), 16, 10) "
             "as bigint)")
    turn = (f"if(({order}) % 2 = 0, "
            f"named_struct('l', pmod(s.l + {sign} * ({noise % 's.r'} % {left}), {left}L), 'r', s.r), "
            f"named_struct('l', s.l, 'r', pmod(s.r + {sign} * ({noise % 's.l'} % {right}), {right}L)))")
    return (f"aggregate(sequence(0, {ROUNDS - 1}), named_struct('l', cast({value} as bigint) div {right}L, "
            f"'r', cast({value} as bigint) % {right}L), (s, i) -> {turn}, s -> s.l * {right}L + s.r)")


def _letters(secret: str, value: str, sign: int) -> str:
    """Permutation of the strings that have digits, capitals and small letters in the same places."""
    order = "i" if sign > 0 else f"{ROUNDS - 1} - i"

    def shifted(half: str, other: str) -> str:
        pad = (f"array_join(transform(sequence(0, length({half}) div 16), b -> "
               f"sha2(concat_ws('|', {_text(secret)}, {order}, b, {other}), 256)), '')")
        step = f"{sign} * cast(conv(substr(pad, 4 * p + 1, 4), 16, 10) as int)"
        char = (f"case when c between '0' and '9' then char(48 + pmod(ascii(c) - 48 + {step}, 10)) "
                f"when c between 'a' and 'z' then char(97 + pmod(ascii(c) - 97 + {step}, 26)) "
                f"when c between 'A' and 'Z' then char(65 + pmod(ascii(c) - 65 + {step}, 26)) else c end")
        return _let("pad", pad, f"array_join(transform(split({half}, ''), (c, p) -> {char}), '')")

    turn = (f"if(({order}) % 2 = 0, named_struct('a', {shifted('s.a', 's.b')}, 'b', s.b), "
            f"named_struct('a', s.a, 'b', {shifted('s.b', 's.a')}))")
    return (f"aggregate(sequence(0, {ROUNDS - 1}), named_struct('a', left({value}, length({value}) div 2), "
            f"'b', substr({value}, length({value}) div 2 + 1)), (s, i) -> {turn}, s -> concat(s.a, s.b))")


def _checksum(digits: str) -> str:
    """Sum by which the last digit of a card number is checked (a multiple of 10 if valid)."""
    return (f"aggregate(transform(split(reverse({digits}), ''), (c, p) -> cast(c as int) * (1 + p % 2)), 0, "
            "(t, x) -> t + if(x > 9, x - 9, x))")


def _refill(template: str, digits: str) -> str:
    """``template`` with its digits replaced, one after another, by ``digits``."""
    return (f"array_join(transform(split({template}, ''), (c, p) -> if(c between '0' and '9', "
            f"substr({digits}, length(regexp_replace(left({template}, p + 1), '[^0-9]', '')), 1), c)), '')")


def _replacement(secret: str, sign: int) -> str:
    """Expression of the pseudonym of the match ``m``; a value that fails its check stays."""
    digits = "regexp_replace(m, '[^0-9]', '')"
    inner = _letters(secret, "substr(d, 2, length(d) - 2)", sign)
    padded = "concat(h, '0')"
    card = _let("d", digits, f"if({_checksum('d')} % 10 <> 0, m, " + _let(
        "h", f"concat(left(d, 1), {inner})",
        _refill("m", f"concat(h, (10 - {_checksum(padded)} % 10) % 10)")) + ")")
    # Area codes and exchanges from 200 on are in use; each side of these borders is permuted by itself.
    line = "n % 10000"
    phone = _let("n", f"cast(right({digits}, 10) as bigint)", _let("x", (
        f"case when n < 2000000000 then {_number(secret, 'phone', 'n', 40000, 50000, sign)} "
        f"when n div 10000 % 1000 < 200 then " + _let("y", _number(
            secret, "exchange", f"((n div 10000000 - 200) * 200 + n div 10000 % 1000) * 10000 + {line}", 40000, 40000, sign),
            "((y div 2000000 + 200) * 1000 + y div 10000 % 200) * 10000 + y % 10000") + " else " + _let("y", _number(
                secret, "line", f"((n div 10000000 - 200) * 800 + n div 10000 % 1000 - 200) * 10000 + {line}",
                80000, 80000, sign),
                "((y div 8000000 + 200) * 1000 + y div 10000 % 800 + 200) * 10000 + y % 10000") + " end"),
        _refill("m", f"concat(left({digits}, length({digits}) - 10), lpad(x, 10, '0'))")))
    area = "cast(left(m, 3) as bigint)"
    social = _let("x", _number(
        secret, "social", f"(({area} - if({area} > 666, 2, 1)) * 99 + cast(substr(m, 5, 2) as bigint) - 1) * 9999"
        " + cast(right(m, 4) as bigint) - 1", 898 * 99, 9999, sign),
        "concat_ws('-', lpad(x div 989901 + if(x div 989901 >= 665, 2, 1), 3, '0'), "
        "lpad(x div 9999 % 99 + 1, 2, '0'), lpad(x % 9999 + 1, 4, '0'))")
    octets = _let("o", "transform(split(m, '[.]'), x -> cast(x as bigint))", _let("x", _number(
        secret, "address", "((o[0] * 256 + o[1]) * 256 + o[2]) * 256 + o[3]", 65536, 65536, sign),
        "if(exists(o, y -> y > 255), m, concat_ws('.', x div 16777216, x div 65536 % 256, x div 256 % 256, x % 256))"))
    # A century has 36525 = 75 * 487 days if its first year is a leap year, else 36524 = 92 * 397.
    day = _let("d", "coalesce(try_to_date(m, 'yyyy-MM-dd'), try_to_date(m, 'dd.MM.yyyy'))", "if(d is null, m, " + _let(
        "c", "make_date(year(d) div 100 * 100, 1, 1)", _let(
            "x", f"if(year(c) % 400 = 0, {_number(secret, 'day', 'datediff(d, c)', 75, 487, sign)}, "
                 f"{_number(secret, 'day', 'datediff(d, c)', 92, 397, sign)})",
            "date_format(date_add(c, cast(x as int)), if(m like '%-%', 'yyyy-MM-dd', 'dd.MM.yyyy'))")) + ")")
    name = "substring_index(m, '@', 1)"
    email = f"concat({_letters(secret, name, sign)}, substr(m, length({name}) + 1))"
    lead = f"regexp_extract(m, {_text(CREDENTIAL_LEAD)}, 0)"
    credential = _let("k", lead, f"concat(k, {_letters(secret, 'substr(m, length(k) + 1)', sign)})")
    return (f"case when m like '%@%' then {email} when m rlike '^[A-Za-z]' then {credential} "
            f"when m rlike {_text('^(?:' + PHONE + ')$')} then {phone} "
            f"when m rlike {_text('^(?:' + SOCIAL + ')$')} then {social} "
            f"when m rlike {_text('^(?:' + DATE + ')$')} then {day} "
            f"when m rlike {_text('^(?:' + ADDRESS + ')$')} then {octets} else {card} end")


def pseudonymised(text: str, secret: str, reverse: bool = False) -> Column:
    """The text in column ``text`` with every personal value replaced.

    Replaced are payment card numbers with a valid checksum, ten-digit phone numbers
    in groups (any area code, with or without +1) or in a row (area code and exchange from 200 on), social security numbers, IPv4 addresses, dates (``yyyy-MM-dd`` and
    ``dd.MM.yyyy``; they stay in their century), the name part of e-mail addresses,
    and credentials. Anything that fails its check stays as it is. A null text
    stays null, and a text without such values is returned unchanged.
    ``reverse`` restores texts made with the same ``secret``, which must not be empty.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    text = f"`{text}`"
    matches = f"regexp_extract_all({text}, {_text(ANY)}, 0)"
    swapped = f"transform(found, m -> {_replacement(secret, -1 if reverse else 1)})"
    joined = _let("gaps", f"split({text}, {_text(ANY)}, -1)", _let(
        "new", swapped, "array_join(transform(gaps, (g, j) -> concat(g, coalesce(get(new, j), ''))), '')"))
    return F.expr(f"case when {text} rlike '[0-9@]|AKIA|[=:]' then " + _let(
        "found", matches, f"if(size(found) = 0, {text}, {joined})") + f" else {text} end")


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with its ``text`` pseudonymised; all other columns, and repeated rows, stay."""
    return docs.withColumn("text", pseudonymised("text", secret))


def run_pseudonymise(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """All documents with personal values replaced by pseudonyms, and whether the text changed.

    Without a ``secret`` one is drawn for this run and kept nowhere, so nobody can reverse it.
    """
    secret = secret or secrets.token_hex(32)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("text").alias("original"))
    return docs.withColumn("text", pseudonymised("original", secret)) \
        .select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))
