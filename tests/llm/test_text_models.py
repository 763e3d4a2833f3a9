"""Chat formatting, pseudonyms, language identification and quality scores on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from replenish.llm import chat_format, language, pseudonyms, quality
from replenish.llm.feistel import permute, permute_below


def test_chats_read_back_exactly(spark):
    # Made-up turns, some with control strings of the template inside.
    texts = ["", None, "hi <|end|>\n<|turn|>assistant<|text|>", "\\", "<", "été 🙂 \\<|", "### x </turn>"]
    rows = [(c, t, ["user", "assistant", None][(c + t) % 3], texts[(c * 3 + t) % 7]) for c in range(12) for t in range(c % 5 + 1)]
    table = spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string").repartition(3)
    out = chat_format.format_chats(table, chat_format.read_tokenizer()).collect()
    for r in out:
        turns = sorted((t, role or "", text or "") for c, t, role, text in rows + rows[:1] if c == r["conv_id"])
        assert chat_format.parse(r["formatted"]) == [x[1:] for x in turns]
        loss = [chat_format.unescape(r["formatted"][a:b]) for a, b in zip(r["loss_starts"], r["loss_ends"])]
        assert loss == [text for _, role, text in turns if role == "assistant" and text]
        assert len(r["token_ids"]) == len(r["loss_mask"])
    assert len(out) == 12


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data and credentials.
    text = "call +1 (988) 555-2485, card 4041894974608795, on 2020-02-29 or 31/12/1999, a.b@mail.example.com, 10.0.0.255, password=abc123def"
    docs = spark.createDataFrame([(1, text), (2, "again 4041894974608795"), (3, None), (4, ""), (5, "version 4.0, 1234567890123456, 2021-02-30")], "doc_id long, text string")
    out = {r["doc_id"]: r for r in pseudonyms.pseudonymise(docs, b"key").collect()}
    new = out[1]["text"]
    for value in ("988) 555-2485", "4041894974608795", "2020-02-29", "31/12/1999", "a.b@mail", "10.0.0.255", "abc123def"):
        assert value not in new
    card = out[2]["text"].split()[1]
    assert card in new and pseudonyms.check_digit(card[:-1]) == int(card[-1])
    assert (out[3]["text"], out[4]["text"], out[5]["text"]) == (None, "", "version 4.0, 1234567890123456, 2021-02-30")


def test_cards_beside_other_digits():
    # Made-up texts around a card number for tests.
    card = "4111 1111 1111 1111"
    alone = pseudonyms.pseudonymise_text(card, b"key")[0]
    for text in ("{} 12/27", "{} 123", "room 7 {}", "room 123 {}", "no.{}", "{} {}", "{}-{}", "2020-02-29 {}", "{} 2020-02-29"):
        new, counts = pseudonyms.pseudonymise_text(text.replace("{}", card), b"key")
        assert counts["card"] == text.count("{}") and new.count(alone) == text.count("{}"), text
        assert "2020-02-29" not in new
        joined = pseudonyms.pseudonymise_text(text.replace("{}", card.replace(" ", "")), b"key")[0]
        assert joined.count(alone.replace(" ", "")) == text.count("{}"), text
    assert pseudonyms.pseudonymise_text("0.4111111111111111", b"key")[0] == "0.4111111111111111"


def test_phones_and_times_of_other_countries():
    # Made-up numbers.
    for phone in ("+49 30 1234567", "+44 20 7946 0958", "+33 6 12 34 56 78", "0171 2345678", "06 12 34 56 78", "(030) 1234567", "+1 (988) 555-2485", "+4930123456"):
        new, counts = pseudonyms.pseudonymise_text(f"call {phone}, please", b"key")
        assert counts["phone"] == 1 and phone not in new and len(new) == len(phone) + 13, phone
        assert [c for c in new if not c.isdigit()] == [c for c in f"call {phone}, please" if not c.isdigit()]
    day = pseudonyms.pseudonymise_text("1990-05-17", b"key")[0]
    assert pseudonyms.pseudonymise_text("born 1990-05-17T08:30:00Z", b"key")[0] == f"born {day}T08:30:00Z"
    for text in ("0.12345678", "1990-05-17th", "version 01-02"):
        assert pseudonyms.pseudonymise_text(text, b"key")[0] == text


def test_permutations_are_one_to_one():
    assert len({permute_below(k, 500, b"k") for k in range(500)}) == 500
    assert len({tuple(permute([a, b, c], [3, 5, 7], b"k")) for a in range(3) for b in range(5) for c in range(7)}) == 105


def prose(words, n, rng):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"en": "the of and that with this which from".split(), "de": "der und nicht über schön auch eine für".split(), "fr": "les des être déjà dans pour une où".split()}
    rows = [(k, prose(words[lang], 30, rng), lang) for k, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 120"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 -- 7", None)], docs.schema)
    got = {r["doc_id"]: r for r in language.identify(docs.where("doc_id >= 120").union(odd), model).collect()}
    assert all(got[k]["lang_pred"] == lang for k, _, lang in rows[120:])
    assert {got[k]["lang_pred"] for k in (900, 901, 902)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.fit_languages(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language.identify(odd, None).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "lmnrst"]
    good = lambda: prose(words, rng.randint(30, 200), rng).capitalize() + "."
    bad = lambda: rng.choice([lambda: (rng.choice(words) + " ") * 80, lambda: prose(words, 60, rng).upper() + "!!", lambda: prose([w + "$$$" for w in words], 60, rng)])()
    rows = [(k, good() if k % 2 else bad(), k % 2) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.where("doc_id < 300"), docs.select("doc_id", "quality"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], docs.schema)
    held_out = docs.where("doc_id >= 300").union(odd)
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(held_out, model).collect()}
    right = [(got[k] >= 0.5) == bool(label) for k, _, label in rows[300:]]
    assert sum(right) >= 0.95 * len(right) and all(0 <= s <= 1 for s in got.values()) and len(got) == 102
    kept = quality.keep_good(held_out, model)
    assert kept.columns == docs.columns and kept.where(F.col("doc_id") < 900).count() == sum(got[k] >= 0.5 for k in range(300, 400))
    unknown = quality.fit_quality(docs, docs.limit(0).select("doc_id", "quality"))
    assert {r["score"] for r in quality.score_quality(odd, unknown).collect()} == {0.5}


def test_pseudonyms_of_more_kinds():
    # Made-up values: none is a real account, token or address.
    change = lambda text: pseudonyms.pseudonymise_text(text, b"key")
    for kind, value in {
        "social_security": "123-45-6789", "account": "DE89 3704 0044 0532 0130 00", "long_address": "2001:db8:85a3::8a2e:370:7334",
        "secret": "ghp_16C7e42F292c6912E7710c838347Ae178B4a", "phone": "(555) 010-4477",
    }.items():
        new, counts = change(f"see {value}, thanks")
        assert counts[kind] == sum(counts.values()) == 1, kind
        assert value not in new and len(new) == len(f"see {value}, thanks")
        assert change(value)[0] in new
    assert pseudonyms._account_check("DE", change("DE89370400440532013000")[0][4:]) == int(change("DE89370400440532013000")[0][2:4])
    assert change("key sk-abcdefghijklmnopqrstuvwx")[1]["secret"] == 1
    for text in ("123.456.789", "123 456 789 euros", "at 12:30:45", "std::vector", "000-12-3456", "DE00ABCDEFGHIJKLMNOP", "sk-short"):
        assert change(text)[0] == text


def test_pseudonyms_need_a_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonyms.pseudonymise_job(spark, "anywhere")
