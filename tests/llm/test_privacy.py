"""Pseudonyms: nothing stays in clear text, and equal values stay linked in every format."""

import re

import pytest

from litigia.llm import pseudonyms


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]


def digits(text):
    return re.sub(r"\D", "", text)


# All values are made up; card, account and taxpayer numbers only have right check digits.
def test_equal_numbers_stay_linked_in_every_format(spark):
    cards = ["4539578763621486", "4539-5787-6362-1486", "4539 5787 6362 1486"]
    phones = ["555-123-4567", "(555) 123-4567", "+1 (555) 123-4567", "555.123.4567"]
    taxpayers = ["111.444.777-35", "11144477735"]
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"]
    groups = [cards, phones, taxpayers, accounts]
    got = iter(replaced(spark, [value for group in groups for value in group]))
    for group in groups:
        new = [next(got) for _ in group]
        assert len({digits(text.removeprefix("+1")) for text in new}) == 1 and digits(new[0]) != digits(group[0])
        for old, text in zip(group, new):
            assert re.sub(r"\d", "0", text).removeprefix("+0") == re.sub(r"\d", "0", old).removeprefix("+0")


def test_account_and_taxpayer_pseudonyms_are_valid(spark):
    values = ["GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606", "ES9121000418450200051332", "529.982.247-25"]
    iban, other, spanish, taxpayer = replaced(spark, [f"to {v} BIC" for v in values])
    for text, country in ((iban, "GB"), (other, "FR"), (spanish, "ES")):
        account = re.sub(" ", "", text[3:-4])
        assert account[:2] == country and account not in [re.sub(" ", "", v) for v in values]
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    number = digits(taxpayer)
    for n in (9, 10):
        assert int(number[n]) == sum(int(d) * (n + 1 - i) for i, d in enumerate(number[:n])) * 10 % 11 % 10
    wrong = ["GB82 WEST 1234 5698 7654 33", "529.982.247-26", "11144477736"]
    assert replaced(spark, wrong) == wrong


def test_only_possible_social_security_numbers_are_replaced(spark):
    impossible = ["000-12-3456", "666-12-3456", "900-12-3456", "123-00-3456", "123-45-0000"]
    assert replaced(spark, impossible) == impossible
    numbers = [f"{area}-{group}-4321" for area in range(101, 199) for group in (11, 99)]
    new = replaced(spark, numbers)
    assert len(set(new)) == len(numbers) and not set(new) & set(numbers)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text) for text in new)


def test_secrets_are_replaced_whole(spark):
    long, mail = "x9" * 400, "a" * 90 + "1@example.com"
    secrets = {
        "token=": long, "password=": "Tr0ub4dor&3horse", "api_key=": "sk_live_4eC39HqLyjW", "Password: ": "hunter22", "SECRET='": "correct horse battery",
        "api-key: \"": "ключ12345", "passwd=": "correcthorsebattery",
    }
    texts = [f"see {name}{value}' \"then" if name[-1] in "'\"" else f"see {name}{value} then" for name, value in secrets.items()]
    for (name, value), text in zip(secrets.items(), replaced(spark, texts)):
        assert text.startswith(f"see {name}") and text.endswith("then") and len(text) in map(len, texts)
        new = text.removeprefix(f"see {name}")
        same = [a == b for a, b in zip(value, new) if a.isalnum()]
        assert sum(same) < 0.4 * len(same), (value, new)
    (new,) = replaced(spark, [f"to {mail}"])
    assert new.endswith(".com") and "aaaa" not in new
    prose = ["The secret: nobody knows.", "a token = word", "secret: " + "a" * 5, "No password here: none", "b" * 50_000]
    assert replaced(spark, prose) == prose


def test_a_key_is_needed(spark):
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(spark.createDataFrame([(1, "x")], "doc_id long, text string"), "")
