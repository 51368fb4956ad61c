"""Tests for PII pseudonymization. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re
from hashlib import sha256, sha384
from itertools import product

import pytest
import regex
from xxhash import xxh64_intdigest

from starledger.llm.people import GIVEN_NAMES, validate_given_names
from starledger.llm.queries import personal_data_surrogates
from starledger.llm.surrogates import assign_surrogates, pseudonymize_pii
from tests.llm.corpus import (
    RARE_WORDS,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows

PII_SAMPLES = [
    ("email", "Write to <{}>.", "Jo.Doe+7@mail.example.com"),
    ("phone", "Call {}!", "+1 (017) 555-0113"),
    ("phone", "Ring {}", "020 7946 0958"),
    ("ipv6", "To [{}]", "2001:db8::8a2e:370:7334"),
    ("secret", "password: {} then", "Tr0ub4dor&3xyzzy"),
    ("secret", "password = {}", "p@ssw0rd-long-made-up"),
    ("secret", "dbPassword='{}';", "made up horse"),
    ("secret", "Send {}.", "eyJMadeUpHeader012345.MadeUpClaims.MadeUpSignature"),
    ("phone", "Tel. {}", "+44 20 7946 0958"),
    ("ipv4", "From {}.", "203.0.113.25"),
    ("ipv6", "From {} on", "2001:0db8:85a3:0:0:8a2e:0370:7334"),
    ("card", "Pay with {}###", "4111 1111 1111 1111"),
    ("iban", "To {} NOW", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "No. {}", "900-12-3456"),
    ("secret", 'token = "{}" here', "04dbebab91ab85687d33eeaaf9ac699e"),
    ("secret", "Use {} now", "ghp_MadeUpForThisTest0123456789"),
]


def rewrite(spark, texts: list[str], key: str = "test key") -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            pseudonymize_pii(make_documents_df(spark, make_document_rows(texts)), key),
            "doc_id",
            "text",
        )
    ]


def shape(text: str) -> str:
    return regex.sub(
        r"\d", "9", regex.sub(r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", text))
    )


def test_each_pii_type_gets_valid_format_preserving_surrogate(spark):
    docs = make_documents_df(
        spark,
        make_document_rows(
            [template.format(value) for _, template, value in PII_SAMPLES]
        ),
    )
    surrogates = {}
    for (kind, template, value), (_, text, n_replaced, kinds) in zip(
        PII_SAMPLES, collect_sorted_rows(pseudonymize_pii(docs, "key"))
    ):
        surrogates[kind] = text[template.index("{") :][: len(value)]
        assert (n_replaced, kinds, text) == (
            1,
            [kind],
            template.format(surrogates[kind]),
        )
        assert surrogates[kind] != value and shape(surrogates[kind]) == shape(value)
        assert not any(
            token in surrogates[kind] for token in re.findall(r"[^\W_]{4,}", value)
        )

    assert ipaddress.ip_address(surrogates["ipv4"]) and ipaddress.ip_address(
        surrogates["ipv6"]
    )
    assert (
        surrogates["email"].endswith(".com")
        and surrogates["phone"].startswith("+44 ")
        and surrogates["secret"].startswith("ghp_")
    )
    digits = surrogates["card"].replace(" ", "")
    assert (
        digits[0] == "4"
        and sum(
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(digits)
        )
        % 10
        == 0
    )
    iban = surrogates["iban"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Quill met Peter Quill, Dr. Roe and QUILL. Anna left.",
        "Ольга Петрова и Иван Петров",
        "Νίκος Παππάκης",
    ]
    latin, cyrillic, greek = rewrite(spark, texts)
    female_name, surname, male_name, doctor_surname, upper_surname = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2, Dr\. (\w+) and (\w+)\. \1 left\.", latin
    ).groups()
    assert female_name in set(GIVEN_NAMES["Latin", "female"].split()) - {"Anna"}
    assert male_name in set(GIVEN_NAMES["Latin", "male"].split()) - {"Peter"}
    assert (
        upper_surname == surname.upper()
        and shape(surname) == "Aaaaa"
        and {surname, doctor_surname}.isdisjoint({"Quill", "Roe"})
    )

    female_name, stem, male_name = regex.fullmatch(
        r"(\w+) (\p{Cyrillic}+)ова и (\w+) \2ов", cyrillic
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
        and stem != "Петр"
    )
    assert (
        regex.fullmatch(r"(\w+) (?!Παππάκ)\p{Greek}+ης", greek)[1]
        in GIVEN_NAMES["Greek", "male"]
    )


def test_name_surrogates_are_consistent_across_documents_name_order_and_case(spark):
    texts = [
        "Anna Quill signed.",
        "Quill, Anna signed. Anna left. ANNA QUILL paid.",
        "Ask Quill.",
        "Dr. Then came.",
    ]
    texts += ["Then QUILL, Anna"] * 50
    first, second, third, doctor_text, *others = rewrite(spark, texts)
    given_name, surname, _ = first.split()
    assert given_name != "Anna" and surname != "Quill" and "Then" not in doctor_text
    assert (
        second
        == f"{surname}, {given_name} signed. {given_name} left. {given_name.upper()} {surname.upper()} paid."
    )
    assert (third, set(others)) == (
        f"Ask {surname}.",
        {f"Then {surname.upper()}, {given_name}"},
    )


def test_infers_names_and_genders_from_context_cues_in_any_script(spark):
    texts_without_cues = [
        "Kevin Brandt",
        "Wei Zhang",
        "José García",
        "Maria van der Berg",
        "Priya K. O'Neill-Okafor Rao Das",
    ]
    texts_with_cues = [
        "Mrs. Priya Raman and Mr. Tunde Okoro met my sister Ngozi",
        "Dr. Արամ Պետրոսյան",
        "Prof. ⲠⲀⲪⲚⲞⲨⲦⲈ",
    ]
    latin, armenian, coptic, *others = rewrite(
        spark, texts_with_cues + texts_without_cues
    )
    female_name, male_name, sister_name = re.fullmatch(
        r"Mrs\. (\w+) \w{5} and Mr\. (\w+) \w{5} met my sister (\w+)", latin
    ).groups()
    assert {female_name, sister_name} < set(
        GIVEN_NAMES["Latin", "female"].split()
    ) and male_name in GIVEN_NAMES["Latin", "male"].split()
    assert regex.fullmatch(
        r"Dr\. (?!Արամ)\p{Armenian}+ (?!Պետրոս)\p{Armenian}+յան", armenian
    )
    assert regex.fullmatch(r"Prof\. (?!ⲠⲀⲪⲚ)\p{Coptic}{8}", coptic)
    assert set(re.findall(r"[A-Z]\w+", " ".join(texts_without_cues))).isdisjoint(
        re.findall(r"\w+", " ".join(others))
    )
    assert " van der " in others[3] and others[4].startswith(f"{female_name} K. ")


def test_surrogates_do_not_collide_with_names_in_corpus(spark):
    given_names = {("Latin", "female"): "Anna Emma", ("Latin", "male"): "Paul Peter"}
    docs = make_documents_df(
        spark,
        make_document_rows(
            ["Anna Quill and Paul Roe", "Emma is a novel, and Peter a book."]
        ),
    )
    (_, replaced), (_, unchanged) = collect_sorted_rows(
        pseudonymize_pii(docs, "key", given_names), "doc_id", "text"
    )
    assert re.fullmatch(
        r"(?!Anna|Emma)\w{3}a \w{5} and \w{3}o \w{3}", replaced
    ) and unchanged.startswith("Emma")


def test_24000_names_in_one_document_get_distinct_surrogates(spark):
    surnames = [
        f"{prefix}{suffix}".title()
        for prefix, suffix in product(RARE_WORDS, RARE_WORDS[:24])
    ]
    (text,) = rewrite(
        spark,
        [
            ", ".join(f"Dr. {surname}" for surname in surnames)
            + f"\nAnna {' '.join(surnames)}"
        ],
    )
    titled_names, consecutive_names = (
        re.findall(r"\w{6,}", line)[-24_000:] for line in text.split("\n")
    )
    assert (
        titled_names == consecutive_names
        and len(set(titled_names) - set(surnames)) == 24_000
    )


def test_surrogate_assignment_matches_reference_implementation(spark):
    def generate_candidate(body: str, attempt: int) -> str:
        seed = xxh64_intdigest(
            sha384(
                f"{sha256(b'key').hexdigest()}:ssn:{attempt}:{body}".encode()
            ).hexdigest(),
            42,
        )
        draws = (
            xxh64_intdigest(position.to_bytes(4, "little"), seed)
            for position in range(len(body) + attempt // 64)
        )
        return "".join(str((draw - (draw >> 63 << 64)) % 10) for draw in draws)

    bodies = [f"{number:02}" for number in range(55)]
    assigned, attempts = {}, range(1)
    while len(assigned) < len(bodies):
        reserved, body_by_candidate = {*bodies, *assigned.values()}, {}
        for body in sorted(bodies - assigned.keys()):
            available = [
                value
                for attempt in attempts
                if (value := generate_candidate(body, attempt)) not in reserved
            ]
            body_by_candidate.setdefault(available[0] if available else None, body)
        assigned |= {body: value for value, body in body_by_candidate.items() if value}
        attempts = range(attempts.stop, attempts.stop + 16)

    schema = "kind string, head string, body string, tail string, gender string"
    entities_df = spark.createDataFrame(
        [("ssn", "", body, "", None) for body in bodies], schema
    ).coalesce(2)
    assert (
        dict(
            collect_sorted_rows(
                assign_surrogates(entities_df, entities_df.select("body"), "key"),
                "body",
                "surrogate",
            )
        )
        == assigned
    )
    assert set(map(len, assigned.values())) == {2, 3}


def test_custom_given_names_are_detected_and_used_as_surrogates(spark):
    given_names = {("Latin", "female"): "Aslı Zeynep", ("Latin", "male"): "Emre Çağan"}
    docs = make_documents_df(
        spark, make_document_rows(["Aslı Strauß met Emre Strauß. ASLI STRAUSS left."])
    )
    ((text,),) = collect_sorted_rows(pseudonymize_pii(docs, "key", given_names), "text")
    surname, upper_surname = re.fullmatch(
        r"Zeynep (?!Strau)(\w+) met Çağan \1\. ZEYNEP (\w+) left\.", text
    ).groups()
    assert upper_surname == surname.upper()


@pytest.mark.parametrize("names", ["", "Kim", "Kim Kim", "Kim lee", "Kim Jo|Ann"])
def test_rejects_invalid_name_lists(names):
    with pytest.raises(ValueError):
        validate_given_names({("Latin", "female"): names})


def test_surrogates_are_consistent_across_formats_and_deterministic_per_key(spark):
    texts = [
        "(017) 555-0113",
        "017.555.0113",
        "+1 017 555 0113",
        "kim@example.org",
        "KIM@Example.org",
    ]
    baseline = rewrite(spark, texts)
    assert len({re.sub(r"\D", "", text)[-10:] for text in baseline[:3]}) == 1
    assert baseline[3] == baseline[4].lower() != baseline[4]
    assert rewrite(spark, texts[::-1]) == baseline[::-1]
    assert set(rewrite(spark, texts, "another key")).isdisjoint(baseline)


def test_surrogates_do_not_collide_when_value_space_is_exhausted(spark):
    # These cover 60% of all addresses with single-digit octets, forcing some surrogates to use more digits.
    originals = [".".join(f"{number:04}") for number in range(6000)]
    replaced = " ".join(
        rewrite(spark, [" ".join(originals[start::6]) for start in range(6)])
    ).split()
    assert len(set(replaced)) == len(originals) and set(replaced).isdisjoint(originals)
    assert (
        all(map(ipaddress.ip_address, replaced))
        and sum(len(address) == 7 for address in replaced) > 3900
    )


def test_non_pii_text_and_edge_case_rows_are_unchanged(spark):
    non_pii_text = "On 2024-03-07 version 1.2.3.4.5 cost 1,234.50; Anna said so @home, by The Book. 999.1.1.1 token: no"
    non_pii_text += " ISBN 9780306406157 at 1700000000000 ms, face::add(x[1::2]), password: ********"
    rows = [*make_edge_case_rows(), (1, non_pii_text, "en", "a")]
    assert_rows_equal(
        pseudonymize_pii(make_documents_df(spark, rows), "key"),
        [(*row[:2], 0, []) for row in rows],
    )


def test_replaces_all_injected_pii_including_in_duplicate_and_null_id_rows(
    spark, corpus_dir, generated_rows
):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|555-\d{4}|\d{16}|(?:\d+\.){3}\d+|[0-9a-f]{40}"
    )
    pii_rows = [row for row in generated_rows if pii_pattern.search(row[1])]
    rows = [*generated_rows, pii_rows[0], (None, *pii_rows[1][1:])]
    with pytest.warns(UserWarning, match="public key"):
        result = collect_sorted_rows(
            personal_data_surrogates(spark, corpus_dir(rows)), "doc_id", "text"
        )
    original_texts = {row[0]: row[1] for row in rows}
    assert len(result) == len(rows) and len(pii_rows) > 10
    for doc_id, text in result:
        pii_values = set(pii_pattern.findall(original_texts[doc_id]))
        assert pii_values.isdisjoint(pii_pattern.findall(text)) and (
            text == original_texts[doc_id]
        ) == (not pii_values)
