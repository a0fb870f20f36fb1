"""Format-preserving pseudonyms for personal data in texts.

Numbers, addresses and dates that pass their kind's own check are replaced
by others of the same format. The replacement is a keyed permutation (a
Feistel network), so equal values get equal pseudonyms in every document,
however they are punctuated, different values different ones, and who holds
the key can undo it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A letter or digit is replaced by one of the same row: ASCII, accented Latin, Greek and Cyrillic letters.
ALPHABETS = (
    "0123456789", UPPER.lower(), UPPER,
    *("".join(filter(str.isalpha, map(chr, range(*ends)))) for ends in ((0xC0, 0xDF), (0xDF, 0x100), (0x391, 0x3AA), (0x3B1, 0x3CA), (0x410, 0x430), (0x430, 0x450))),
)
#: The dates that are permuted, 1900-01-01 to 2099-12-31, are 17 x 4297 days.
FIRST_DAY, DAY_ROWS, DAY_COLUMNS = "1900-01-01", 17, 4297
#: Permutations after which a value has surely met another valid one: dates that can only be read day first, social-security numbers.
MOST_TURNS = 64
#: The length of an international bank account number in each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV", 22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT", 26: "IS TR", 27: "FR GR IT MC SM", 28: "AL AZ CY DO GT HU LB PL",
    29: "BR PS QA UA", 30: "JO KW MU", 31: "MT",
}

# possessive, and only at the start of a run: a long run without "@" is read once
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?!-?\d)"
WRITTEN_DATE = r"(?<![\d./])(?:\d{1,2}\.\d{1,2}\.|\d{1,2}/\d{1,2}/)(?:19|20)\d\d(?![./]?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)"
TAXPAYER = r"(?<![\d.-])(?:\d{3}\.\d{3}\.\d{3}-\d\d|\d{11})(?![.-]?\d)"
ACCOUNT = r"(?<![A-Za-z0-9])(?=[A-Z]{2}\d\d)(?:%s)(?![A-Za-z0-9])" % "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()
)
PHONE = "|".join((
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)",
    r"(?<![\d+])\+\d{1,3}[ .-]\d{2,4}[ .-]\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"(?<![\d+])\+[1-9]\d{0,2}[ .-]?\d{7,12}(?!\d)",
    r"(?<![\d+.-])(?:1[ .-])?(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|\d{3} \d{3} )\d{4}(?![.-]?\d)",
))
CARD = r"(?<![\d.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![.-]?\d)"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
SECRET_NAME = r"(?i:password|passwd|token|secret|api[_-]?key)[\"']? {0,3}[=:] {0,3}"
# a value runs to its closing quote, or else to white space; short words without a digit are prose
SECRET = (
    rf"(?<![A-Za-z]){SECRET_NAME}(?:\"(?=[^\"\r\n]{{8,64}}\")[^\"]+|'(?=[^'\r\n]{{8,64}}')[^']+|[\"']?(?=[^\s\"']{{12}}|[^\s\"'\d]{{0,11}}\d)[^\s\"']{{8,}})"
)
PERSONAL = "|".join((SECRET, EMAIL, IPV4, DATE, WRITTEN_DATE, SOCIAL, TAXPAYER, ACCOUNT, PHONE, CARD, ACCESS_KEY))
#: Texts without any of these signs hold nothing of the kinds above.
SIGN = r"@|\d\d|\d\.\d|(?i:passw|token|secret|api[_-]?key)|AKIA"
#: What a value begins or ends with that its pseudonym keeps: country code, key type, name of a secret; top-level domain.
COUNTRY = r"\+(?:\d{1,3}(?=[ .(-])|1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
KEPT_HEAD = rf"^(?:{COUNTRY}|1(?=[ .-]\d{{3}}([ .-])\d{{3}}\1\d{{4}}$)|AKIA|{SECRET_NAME}[\"']?)"
KEPT_TAIL = r"^[^\s:=]+@.*(\.[A-Za-z]+)$"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` reads it."""
    return F.transform(F.array(value), use)[0]


def _feistel(left: Column, right: Column, key: str, add: Callable[[Column, Column, int], Column]) -> Column:
    """Both halves, each changed in turn by an amount that the key and the other half decide."""

    def step(state: Column, number: Column) -> Column:
        def digest(half: Column) -> Column:
            return F.sha2(F.concat_ws("|", F.lit(key), number, half), 256)

        turn = number % 2 == 0
        return F.struct(
            F.when(turn, add(state["left"], digest(state["right"]), 0)).otherwise(state["left"]).alias("left"),
            F.when(turn, state["right"]).otherwise(add(state["right"], digest(state["left"]), 1)).alias("right"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("left"), right.alias("right")), step)


def _amount(digest: Column, at: Column | int, digits: int) -> Column:
    return F.conv(F.substring(digest, F.lit(at) if isinstance(at, int) else at, F.lit(digits)), 16, 10).cast("long")


def permute_text(text: Column, key: str) -> Column:
    """Digits become digits, letters letters of the same case, and other signs stay."""

    def move(char: Column, step: Column) -> Column:
        moved = char
        for letters in reversed(ALPHABETS):
            place = F.position(char, F.lit(letters))
            moved = F.when(place > 0, F.substring(F.lit(letters), ((place - 1 + step) % len(letters) + 1).cast("int"), F.lit(1))).otherwise(moved)
        return moved

    def add(half: Column, digest: Column, _: int) -> Column:
        chars = F.filter(F.split(half, ""), lambda char: char != "")
        return F.array_join(F.transform(chars, lambda char, at: move(char, _amount(digest, at % 31 * 2 + 1, 4))), "")

    def permute(text: Column) -> Column:
        middle = F.floor(F.length(text) / 2).cast("int")
        halves = _feistel(F.substring(text, F.lit(1), middle), F.substring(text, middle + 1, F.length(text)), key, add)
        return _once(halves, lambda halves: F.concat(halves["left"], halves["right"]))

    return _once(text, permute)


def _only(signs: str, text: Column) -> Column:
    return F.regexp_replace(text, f"[^{signs}]", "")


def _in_places_of(text: Column, signs: Column) -> Column:
    """A short text with its digits and capitals replaced by `signs` in order; what stands between them stays."""

    def place(char: Column, at: Column) -> Column:
        before = F.length(_only("A-Z0-9", F.substring(text, F.lit(1), at)))
        return F.when(char.rlike("[A-Z0-9]"), F.substring(signs, before + 1, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda char: char != ""), place), "")


def _permute_number(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """A pair of numbers below `sizes`, permuted among all such pairs."""
    return _feistel(left.cast("long"), right.cast("long"), key, lambda half, digest, side: (half + _amount(digest, 1, 12)) % sizes[side])


def _other_day(day: Column, key: str) -> Column:
    """A day, counted from the first, as another one of the same two centuries."""
    pair = _permute_number(F.floor(day / DAY_COLUMNS), day % DAY_COLUMNS, (DAY_ROWS, DAY_COLUMNS), key)
    return (pair["left"] * DAY_COLUMNS + pair["right"]).cast("int")


def permute_date(text: Column, key: str) -> Column:
    """An ISO date as another day of the same two centuries; what is no date stays."""
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_date(text, "yyyy-MM-dd"), first)
    return F.when(day.isNotNull(), F.date_format(F.date_add(first, _other_day(day, key)), "yyyy-MM-dd")).otherwise(text)


def permute_written_date(text: Column, key: str) -> Column:
    """A date like 14.03.1985, 03/14/1985 or 14/03/1985 as another one in the same order; what is no date stays.

    With slashes the month is read first where that gives a date. A date
    that can only be read day first gets another such date, so that no two
    dates share a pseudonym. Equal days get equal ones in every format.
    """
    first = F.lit(FIRST_DAY).cast("date")
    parts = F.transform(F.split(text, "[./]"), lambda part: F.lpad(part, 2, "0"))
    year, dotted, padded = F.substring(text, -4, 4), F.contains(text, F.lit(".")), F.length(text) == 10

    def day_of(month: Column, day: Column) -> Column:
        return F.datediff(F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd"), first)

    def written(day: Column, order: tuple[str, str], sign: str) -> Column:
        date = F.date_add(first, day)
        long, short = (sign.join((*(part * n for part in order), "yyyy")) for n in (2, 1))
        return F.when(padded, F.date_format(date, long)).otherwise(F.date_format(date, short))

    def turn(state: Column, _: Column) -> Column:
        done = state["moved"] & (F.dayofmonth(F.date_add(first, state["day"])) > 12)
        return F.when(done, state).otherwise(F.struct(_other_day(state["day"], key).alias("day"), F.lit(True).alias("moved")))

    day_first, month_first = day_of(parts[1], parts[0]), day_of(parts[0], parts[1])
    start = F.struct(day_first.alias("day"), F.lit(False).alias("moved"))
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_TURNS)), start, turn)["day"]
    return (
        F.when(dotted & day_first.isNotNull(), written(_other_day(day_first, key), ("d", "M"), "."))
        .when(~dotted & month_first.isNotNull(), written(_other_day(month_first, key), ("M", "d"), "/"))
        .when(~dotted & day_first.isNotNull(), written(walked, ("d", "M"), "/"))
        .otherwise(text)
    )


def permute_address(text: Column, key: str) -> Column:
    """An IPv4 address as another one; what has a part above 255 stays."""
    parts = F.transform(F.split(text, r"\."), lambda part: part.cast("int"))
    pair = _permute_number(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key)
    numbers = [F.floor(pair["left"] / 256), pair["left"] % 256, F.floor(pair["right"] / 256), pair["right"] % 256]
    return F.when(F.array_max(parts) < 256, F.concat_ws(".", *[n.cast("string") for n in numbers])).otherwise(text)


def _check_sum(number: Column) -> Column:
    """The Luhn sum of the digits in a text; a valid card number's ends in 0."""
    digits = F.filter(F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), ""), lambda d: d != "")
    values = F.transform(digits, lambda d, at: F.when(at % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _with_card_digit(body: Column) -> Column:
    digit = (10 - _check_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.concat(body, digit.cast("string"))


def _with_taxpayer_digits(body: Column) -> Column:
    """The first nine digits of a Brazilian taxpayer number with its two check digits: weights fall to 2 at the last digit."""

    def longer(number: Column, _: Column) -> Column:
        chars = F.filter(F.split(number, ""), lambda d: d != "")
        weighted = F.transform(chars, lambda d, at: d.cast("int") * (F.length(number) + 1 - at))
        total = F.aggregate(weighted, F.lit(0), lambda total, value: total + value)
        return F.concat(number, (total * 10 % 11 % 10).cast("string"))

    return F.aggregate(F.array(F.lit(1), F.lit(2)), body, longer)


def _account_remainder(account: Column) -> Column:
    """An account number's remainder by 97, country and check digits last, letters read as 10 to 35; 1 for valid ones."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(total: Column, char: Column) -> Column:
        letter = F.position(char, F.lit(UPPER))
        return F.when(letter > 0, total * 100 + letter + 9).otherwise(total * 10 + char.try_cast("int")) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda char: char != ""), F.lit(0), add)


def permute_social(text: Column, key: str) -> Column:
    """A social-security number as another that can exist; one that can't stays."""
    possible = r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}$"

    def turn(state: Column, _: Column) -> Column:
        done = state["moved"] & state["number"].rlike(possible)
        return F.when(done, state).otherwise(F.struct(permute_text(state["number"], key).alias("number"), F.lit(True).alias("moved")))

    digits = _only("0-9", text)
    start = F.struct(digits.alias("number"), F.lit(False).alias("moved"))
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_TURNS)), start, turn)["number"]
    return F.when(digits.rlike(possible), _in_places_of(text, walked)).otherwise(text)


def permute_numbered(text: Column, key: str) -> Column:
    """A card, taxpayer, account or phone number, a secret or an e-mail address as another one.

    The separators of numbers stay where they are and don't affect the
    digits. Where a kind has check digits, the new number's are right, and a
    number whose own are wrong stays.
    """

    def change(parts: Column) -> Column:
        signs, kind = parts["signs"], parts["kind"]
        valid = (
            F.when(kind == "card", _check_sum(signs) % 10 == 0)
            .when(kind == "taxpayer", _with_taxpayer_digits(F.substring(signs, 1, 9)) == signs)
            .when(kind == "account", _account_remainder(signs) == 1).otherwise(True)
        )
        permuted_part = (
            F.when(kind == "card", F.regexp_replace(signs, ".$", "")).when(kind == "taxpayer", F.substring(signs, 1, 9))
            .when(kind == "account", F.substring(signs, F.lit(5), F.length(signs))).otherwise(signs)
        )

        def rebuild(permuted: Column) -> Column:
            country = F.substring(signs, 1, 2)
            check = F.lpad((98 - _account_remainder(F.concat(country, F.lit("00"), permuted))).cast("string"), 2, "0")
            number = (
                F.when(kind == "card", _with_card_digit(permuted)).when(kind == "taxpayer", _with_taxpayer_digits(permuted))
                .when(kind == "account", F.concat(country, check, permuted)).otherwise(permuted)
            )
            placed = F.when(kind == "text", permuted).otherwise(_once(number, lambda number: _in_places_of(parts["inner"], number)))
            return F.concat(parts["head"], placed, parts["tail"])

        return F.when(valid, _once(permute_text(permuted_part, key), rebuild)).otherwise(text)

    kinds = {"taxpayer": TAXPAYER, "account": ACCOUNT, "card": CARD, "phone": PHONE}
    kind = reduce(lambda found, name: F.when(text.rlike(f"^(?:{kinds[name]})$"), name).otherwise(found), reversed(kinds), F.lit("text"))
    head, tail = F.regexp_extract(text, KEPT_HEAD, 0), F.regexp_extract(text, KEPT_TAIL, 1)

    def cut(ends: Column) -> Column:
        inner = F.substring(text, F.length(ends["head"]) + 1, F.length(text) - F.length(ends["head"]) - F.length(ends["tail"]))
        signs = F.when(ends["kind"] == "text", inner).otherwise(_only("A-Z0-9", inner))
        return F.struct(ends["kind"].alias("kind"), ends["head"].alias("head"), ends["tail"].alias("tail"), inner.alias("inner"), signs.alias("signs"))

    ends = F.struct(kind.alias("kind"), head.alias("head"), tail.alias("tail"))
    return _once(_once(ends, cut), change)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value of any kind; the value itself if it fails its kind's check."""
    return (
        F.when(value.rlike(f"^(?:{DATE})$"), permute_date(value, key))
        .when(value.rlike(f"^(?:{WRITTEN_DATE})$"), permute_written_date(value, key))
        .when(value.rlike(f"^(?:{IPV4})$"), permute_address(value, key))
        .when(value.rlike(f"^(?:{SOCIAL})$"), permute_social(value, key))
        .otherwise(permute_numbered(value, key))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, n_replaced) of every document, with pseudonyms in place of personal data.

    Found are e-mail and IPv4 addresses, dates, social-security, taxpayer,
    account, phone and card numbers, access keys and assigned secrets, each
    in full. Phone and card numbers get the same digits however they are
    punctuated. `key` must not be empty. Everything between
    them, and whatever fails its check, stays as it is, so a document
    without personal data keeps its text. Null texts stay null; repeated
    rows get the same text.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    marked = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(SIGN), F.lit(False)).alias("likely"))
    none = F.array().cast("array<string>")
    found = marked.select(
        "doc_id", "text",
        F.when(F.col("likely"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))).otherwise(none).alias("values"),
    )
    found = found.withColumn("pseudonyms", F.transform("values", lambda value: pseudonym(value, key)))
    between = F.split("text", PERSONAL, -1)
    woven = F.zip_with(between, F.col("pseudonyms"), lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    changed = F.filter(F.arrays_zip("values", "pseudonyms"), lambda pair: pair["values"] != pair["pseudonyms"])
    return found.select(
        "doc_id",
        F.when(F.size("values") > 0, F.array_join(woven, "")).otherwise(F.col("text")).alias("text"),
        F.size(changed).cast("long").alias("n_replaced"),
    )
