"""Format-preserving pseudonyms for personal data in texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The patterns look at the next character first: what must not stand before a value takes far longer to rule out
# and is only looked for where a value could begin.

#: 13 to 19 digits in one run, or in the groups printed on cards, with spaces or hyphens between them.
CARD = (r"(?=[2-6][0-9])(?<![0-9+]|[0-9]-|\b[A-Z]{2}|\b[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){0,6} )(?=[3-6]|2[ -]?(?:2[ -]?0[ -]?[0-4]|2[ -]?2[ -]?[1-9]|2[ -]?[3-9]|[3-6]|7[ -]?[01]|7[ -]?2[ -]?0))"
        r"(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{3})?|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})(?![0-9])")
#: Country, check digits and account, in one run or in groups of four.
IBAN = r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
#: A US social security number: area, group and serial number.
SOCIAL = r"(?=[0-9]{3}-)(?<![0-9]|[0-9]-)(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9]|-[0-9])"
#: After a space a date, an address or a card number is no part of the phone number before it.
OTHER = r"[0-9]{4}[./-][01]?[0-9][./-]|[0-9]{1,3}[./][0-9]{1,3}[./]|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{13}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}|[0-9]{4} [0-9]{6} [0-9]{4}"
#: With a country code (7 to 15 digits in all), ten digits as 3-3-4, or with a leading zero in pairs or after an area code.
PHONE = (r"(?=[+(0-9])(?:\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}(?![0-9])|\+1[ .-]?[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
         rf"|\+[1-9][0-9]{{0,2}}(?:[ .-]?\(0\))?(?:[ ./-]?\([0-9]{{1,5}}\))?(?:(?: (?!{OTHER})|[./-])?[0-9]){{4,14}}(?![0-9])"
         r"|(?<![0-9+]|[0-9][ .-])(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])"
         r"|(?<![0-9+]|[0-9][ .,-])0[1-9](?:([ .-])[0-9]{2}\2[0-9]{2}\2[0-9]{2}\2[0-9]{2}|[0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4})(?![0-9]|[.-][0-9]))")
#: What stands before the national number: the country code and a zero in brackets, or the prefix of calls within a country.
PHONE_HEAD = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})(?:[ .-]?\(0\))?|0|1(?=[ .-]))"
ADDRESS = r"(?=[0-9])(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
YEAR = "(?:1[89]|2[01])[0-9]{2}"
#: The twelve months with what stands between them and the day and the year; the day comes first, except in the last two.
MONTHS = [f"{before}{month}{after}" for before, after, months in (
    (" ", " ", "January February March April May June July August September October November December"),
    (" ", " ", "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"),
    (". ", " ", "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"),
    (" ", " ", "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"),
    (" de ", " de ", "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"),
    ("", " ", "January February March April May June July August September October November December"),
    ("", " ", "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec")) for month in months.split()]
DAY_FIRST = 60
DATE = (rf"(?=[0-9JFMASOND])(?:(?<![0-9-]){YEAR}-[01][0-9]-[0-3][0-9](?![0-9-])|(?<![0-9]|[0-9][./-]){YEAR}([./])[01]?[0-9]\1[0-3]?[0-9](?![0-9]|[./-][0-9])"
        rf"|(?<![0-9]|[0-9][./-])[0-3]?[0-9]([./-])[0-3]?[0-9]\2{YEAR}(?![0-9]|[./-][0-9])"
        rf"|(?<![0-9])[0-3]?[0-9](?:{'|'.join(m.replace('.', '[.]') for m in MONTHS[:DAY_FIRST])}){YEAR}(?![0-9])"
        rf"|(?<![\p{{L}}])(?:{'|'.join(MONTHS[DAY_FIRST:])})[0-3]?[0-9],? {YEAR}(?![0-9]))")
#: A name is tried from its first character only, else a very long word without an @ would be read again from
#: each of its characters. A domain has at most 127 parts.
EMAIL = r"(?:\G|(?<![\p{L}0-9._%+-]))[\p{L}0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}"
#: Days of the 400 years in which the calendar repeats, as a product of two numbers of like size.
DAYS, FIRST_DAY = (189, 773), "1800-01-01"
ROUNDS = 8


def _keyed(key: str, *parts: Column) -> Column:
    """A number from the keyed SHA-256 of the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, sizes: tuple, key: str, kind: Column) -> tuple[Column, Column]:
    """Feistel network on a pair of numbers below ``sizes``: each round shifts one by a keyed function of the other.

    Each round can be undone, so different pairs stay different.
    """
    state = F.array(left.cast("long"), right.cast("long"))
    a, b = (s if isinstance(s, Column) else F.lit(s) for s in sizes)

    def one_round(s: Column, i: Column) -> Column:
        x, y = s[0], s[1]
        return (F.when(i % 2 == 0, F.array(F.pmod(x + _keyed(key, kind, i.cast("string"), y.cast("string")) % a, a), y))
                .otherwise(F.array(x, F.pmod(y + _keyed(key, kind, i.cast("string"), x.cast("string")) % b, b))))

    done = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, one_round)
    return done[0], done[1]


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another digit string of the same length, up to 36 digits."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    pair = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), (power(half), power(n - half)), key, F.concat(F.lit(kind), n.cast("string")))
    return F.concat(F.lpad(pair[0].cast("string"), half, "0"), F.lpad(pair[1].cast("string"), n - half, "0"))


def bare(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def laid_out(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced, in order, by as many new ones."""
    start = F.struct(F.lit("").alias("out"), digits.alias("left"))
    return F.aggregate(F.split(layout, ""), start, lambda acc, c: F.when(c.between("0", "9"), F.struct(
        F.concat(acc["out"], F.substring(acc["left"], 1, 1)).alias("out"), F.substring(acc["left"], F.lit(2), F.length(acc["left"])).alias("left")))
        .otherwise(F.struct(F.concat(acc["out"], c).alias("out"), acc["left"].alias("left"))), lambda acc: acc["out"])


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes a card number valid."""
    value = lambda c, i: F.when(i % 2 == 0, F.when(c.cast("int") > 4, c.cast("int") * 2 - 9).otherwise(c.cast("int") * 2)).otherwise(c.cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda t, d: t + d)
    return F.pmod(-total, F.lit(10)).cast("string")


def card_pseudonym(value: Column, key: str) -> Column:
    """A valid card number in the same layout for a valid one; others aren't card numbers and stay."""
    digits = bare(value)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = permuted_digits(body, key, "card")
    return F.when(luhn_digit(body) == F.substring(value, -1, 1), laid_out(value, F.concat(new, luhn_digit(new)))).otherwise(value)


def iban_digits(country: Column, account: Column) -> Column:
    """The check digits that make an account number valid: letters count from 10, and the whole is 1 modulo 97."""
    value = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), lambda r, c: (r * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def iban_pseudonym(value: Column, key: str) -> Column:
    """A valid account number of the same country, with the same letters, for a valid one; others stay."""
    country, account = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    packed = lambda x: F.replace(x, F.lit(" "), F.lit(""))
    new = laid_out(account, permuted_digits(bare(account), key, "iban"))
    valid = (iban_digits(country, packed(account)) == F.substring(value, 3, 2)) & (F.length(bare(account)) > 1)
    return F.when(valid, F.concat(country, iban_digits(country, packed(new)), new)).otherwise(value)


def social_pseudonym(value: Column, key: str) -> Column:
    """Another social security number that could have been issued: areas 001 to 899 without 666."""
    part = [F.element_at(F.split(value, "-"), i).cast("long") for i in (1, 2, 3)]
    area, rest = permuted(part[0] - F.when(part[0] > 666, 2).otherwise(1), (part[1] - 1) * 9999 + part[2] - 1, (898, 99 * 9999), key, F.lit("social"))
    return F.format_string("%03d-%02d-%04d", area + F.when(area >= 665, 2).otherwise(1), F.floor(rest / 9999) + 1, rest % 9999 + 1)


def phone_pseudonym(value: Column, key: str) -> Column:
    """Another national number in the same layout; the country code stays."""
    head = F.regexp_extract(value, PHONE_HEAD, 0)
    rest = F.substring(value, F.length(head) + 1, F.length(value))
    return F.concat(head, laid_out(rest, permuted_digits(bare(rest), key, "phone")))


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IPv4 address; numbers above 255 aren't addresses and stay."""
    part = [F.element_at(F.split(value, r"\."), i).cast("long") for i in range(1, 5)]
    pair = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, F.lit("address"))
    new = F.concat_ws(".", *[x.cast("string") for p in pair for x in (F.floor(p / 256), p % 256)])
    return F.when(F.greatest(*part) < 256, new).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another date of the same 400 years in the same spelling; days that no calendar has stay.

    Of two numbers before the year the first is the day, unless only the second can be.
    """
    names, numbers = F.array(*map(F.lit, MONTHS)), F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    name = F.array_position(names, F.regexp_extract(value, r"^[0-9]*(\D*\p{L}\D*)[0-9]", 1)).cast("int") - 1
    named, year_first = name >= 0, F.length(numbers[0]) == 4
    month_first = ~named & ~year_first & (numbers[1].cast("int") > 12)
    year = F.when(year_first, numbers[0]).otherwise(F.element_at(numbers, -1))
    month = F.when(named, (name % 12 + 1).cast("string")).when(month_first, numbers[0]).otherwise(numbers[1])
    day = F.when(year_first, F.get(numbers, F.lit(2))).when(month_first, numbers[1]).otherwise(numbers[0])
    at = F.datediff(F.try_to_date(F.concat_ws("-", year, month, day), "y-M-d"), F.lit(FIRST_DAY).cast("date"))
    pair = permuted(F.floor(at / DAYS[1]), at % DAYS[1], DAYS, key, F.lit("date"))
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (pair[0] * DAYS[1] + pair[1]).cast("int"))

    def written(new: Column) -> Column:
        short = F.exists(numbers, lambda n: F.length(n) == 1)
        d, m = (F.when(short, F.date_format(new, x)).otherwise(F.date_format(new, x + x)) for x in "dM")
        y = F.date_format(new, "yyyy")
        sign = F.regexp_extract(value, "[./-]", 0)
        new_name = F.get(names, name - name % 12 + F.month(new) - 1)
        comma = F.when(value.contains(","), ", ").otherwise(" ")
        return (F.when(named & (name < DAY_FIRST), F.concat(d, new_name, y)).when(named, F.concat(new_name, d, comma, y))
                .when(year_first, F.concat(y, sign, m, sign, d)).when(month_first, F.concat(m, sign, d, sign, y)).otherwise(F.concat(d, sign, m, sign, y)))

    return F.coalesce(F.get(F.transform(F.array(new), written), F.lit(0)), value)


def email_pseudonym(value: Column, key: str) -> Column:
    """An address at a reserved domain, named by the keyed hash of the original in lower case.

    The name has letters only, so that no later pattern finds a number in it.
    """
    name = F.substring(F.sha2(F.concat(F.lit(key + "|email|"), F.lower(value)), 256), 1, 16)
    return F.concat(F.lit("user-"), F.translate(name, "0123456789", "ghijklmnop"), F.lit("@example.com"))


#: Kinds in the order in which they are replaced.
KINDS: dict[str, tuple[str, Callable[[Column, str], Column]]] = {
    "email": (EMAIL, email_pseudonym), "iban": (IBAN, iban_pseudonym), "social": (SOCIAL, social_pseudonym), "phone": (PHONE, phone_pseudonym), "address": (ADDRESS, address_pseudonym),
    "date": (DATE, date_pseudonym), "card": (CARD, card_pseudonym),
}


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """Return (doc_id, text, n_replaced) for every row of ``docs`` (doc_id, text).

    Valid card, account (IBAN) and social security numbers, phone numbers, IPv4 addresses and dates become other
    valid values of the same form, in the common spellings, under a keyed permutation, so equal values stay equal and different ones stay different; e-mail
    addresses get a keyed name. Who knows ``key`` can undo all but the names. All other text stays. A null text stays null with nothing replaced; repeated
    rows come back repeated.
    """
    out = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced"))
    for pattern, pseudonym in KINDS.values():
        def replaced(value: Column, pseudonym=pseudonym) -> Column:
            return F.struct(value.alias("old"), pseudonym(value, key).alias("new"))

        # The text between the matches, and the matches: there is always one piece more.
        values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        found = out.withColumn("found", F.when(F.col("text").rlike(pattern), F.transform(values, lambda v: replaced(v))))
        pieces = F.zip_with(F.split("text", pattern), "found", lambda piece, v: F.concat(piece, F.coalesce(v["new"], F.lit(""))))
        changed = F.size(F.filter("found", lambda v: v["old"] != v["new"]))
        out = found.select("doc_id", F.when(F.col("found").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias("text"),
                           (F.col("n_replaced") + F.when(F.col("found").isNull(), 0).otherwise(changed)).alias("n_replaced"))
    return out
