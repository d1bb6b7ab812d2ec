import random
import re
from datetime import date, datetime

import pytest

from larder.llm.feistel import FeistelCipher
from larder.llm.pseudonyms import pseudonymize, depseudonymize, rewrite_text
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text

# The key and all PII in this file are synthetic test data.
KEY = b"a key only for these tests"
VALUES = {
    "Jo.Doe81@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "192.0.2.017": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "February 29, 1984": "date",
    "29/02/1984": "date",
    "2/9/1984": "date",
    "05 May 2001": "date",
}
PII_NEAR_MISSES = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-05-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "1983-02-29",
    "id4111111111111111",
    "version 2.0 of 2004 costs 1,299.00",
]


def pseudonymize_text(text: str, key: bytes = KEY) -> str:
    return rewrite_text(text, FeistelCipher(key))[0]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    encrypted = [
        FeistelCipher(KEY).permute(plaintext, size, "t") for plaintext in range(size)
    ]
    decrypted = [
        FeistelCipher(KEY, inverse=True).permute(ciphertext, size, "t")
        for ciphertext in encrypted
    ]
    assert sorted(encrypted) == decrypted == list(range(size))


@pytest.mark.parametrize("value, kind", VALUES.items())
def test_pseudonyms_are_valid_and_format_preserving(value, kind):
    pseudonym, spans = rewrite_text(value, FeistelCipher(KEY))
    assert spans == [(kind, 0, len(pseudonym))]
    assert (
        len({value, pseudonym, pseudonymize_text(value, b"another key for the tests")})
        == 3
    )
    assert rewrite_text(pseudonym, FeistelCipher(KEY, inverse=True)) == (
        value,
        [(kind, 0, len(value))],
    )
    if kind != "date":
        for char_class in ("[0-9]", "[a-z]", "[A-Z]"):
            value, pseudonym = (
                re.sub(char_class, char_class[1], text) for text in (value, pseudonym)
            )
        assert pseudonym == value


def test_pseudonyms_have_valid_check_digits():
    card_digits = [int(digit) for digit in pseudonymize_text("4111111111111111")]
    doubled = [2 * digit - 9 * (digit > 4) for digit in card_digits[::2]]
    assert card_digits[0] == 4 and sum(doubled + card_digits[1::2]) % 10 == 0
    iban = pseudonymize_text("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_text("4111111111111111") == extract_digits(
        pseudonymize_text("4111-1111-1111-1111")
    )
    assert extract_digits(
        pseudonymize_text("+1 (202) 555-0143")
    ) == "1" + extract_digits(pseudonymize_text("202.555.0143"))
    assert pseudonymize_text("JO@EXAMPLE.COM").lower() == pseudonymize_text(
        "jo@example.com"
    )
    expected_date = date.fromisoformat(pseudonymize_text("1984-02-29"))
    assert (
        datetime.strptime(pseudonymize_text("29.02.1984"), "%d.%m.%Y").date()
        == expected_date
    )
    assert (
        datetime.strptime(pseudonymize_text("February 29, 1984"), "%B %d, %Y").date()
        == expected_date
    )


@pytest.mark.parametrize("text", PII_NEAR_MISSES)
def test_invalid_values_are_unchanged(text):
    assert rewrite_text(text, FeistelCipher(KEY)) == (text, [])


def test_pseudonymization_is_consistent_across_documents_and_reversible(spark):
    rng = random.Random(0)
    values_per_doc = [
        rng.choices([*VALUES, *PII_NEAR_MISSES], k=count)
        for count in [*range(30), 3000]
    ]
    texts = [f" 😀 {generate_text(0, 3)} ".join(values) for values in values_per_doc]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    pseudonymized_df = pseudonymize(docs.repartition(3), KEY)

    rows = collect_sorted(pseudonymized_df)
    pseudonyms = {value: pseudonymize_text(value) for value in VALUES}
    for row, values in zip(rows, values_per_doc):
        actual = [
            (row.text[span.start : span.end], span.kind) for span in row.personal_data
        ]
        assert actual == [
            (pseudonyms[value], VALUES[value]) for value in values if value in VALUES
        ]
        assert row.n_chars == len(row.text)
    assert [(row.text, row.personal_data) for row in rows[len(texts) :]] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(depseudonymize(pseudonymized_df, KEY).drop("personal_data"), docs)


def test_cipher_rejects_short_key_and_omits_key_from_repr():
    assert KEY.decode() not in repr(FeistelCipher(KEY))
    with pytest.raises(ValueError, match="16"):
        FeistelCipher(b"short")
