"""Operators on single texts against plain Python versions and the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimscope.llm import fertility, secret_scan
from claimscope.llm.bpe import bpe_round_trip
from claimscope.llm.jobs import OTHER_BAND, PROSE_BANDS
from claimscope.llm.packing import ByteBpe, cut_lengths, pack_documents

ODD_TEXTS = [
    None, "", " \n\t ", "a", "Plain words, twice: plain words.\nPlain words, twice: plain words.", "It's 12 o'clock, WE'LL go\u00a0on  now ",
    "Straße ÉTÉ e\u0301te\u0301 ΟΔΟΣ İstanbul", "漢字 🎉👍🏽 ½²", "<|endoftext|> and <|startoftext|>x<|endoftext|>", "x\x1cy \x00 z", " lead\n  gap \t\n end  ",
    "word " * 3000, "unbroken" * 4000,
]


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def frame(spark, texts, **extra):
    rows = [(i, t, *extra.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {k} string" for k in extra))


def test_bpe_ids_and_decoded_text_equal_the_library(spark):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = frame(spark, ODD_TEXTS, ids="clashing").select("doc_id", bpe_round_trip(spark, F.col("text"), path).alias("e")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.e.ids == ids
        assert row.e.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", [
    " " * 5_000_000, "\t" * 5_000_000, "\n" * 5_000_000, "a" + " " * 20_000 + "b", "a" + "\n" * 20_000 + "b c" + " \n" * 9_000 + "'s ", "\x1c" * 12_000 + " b"])
def test_long_white_space_is_encoded_as_the_library_does(text):
    path = vocabulary("byte_bpe_50k.json")
    with open(path, "rb") as file:
        ids = ByteBpe(file.read()).encode(text)
    assert array("I", ids).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_holds_each_token_once_in_full_sequences(spark):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS * 3
    pieces = pack_documents(frame(spark, texts, length="clashing"), path, capacity=64).collect()
    of_document, of_sequence = {}, {}
    for p in pieces:
        of_document.setdefault(p.doc_id, []).append(p)
        of_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        parts = sorted(of_document[i], key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in parts)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids) // 4}
    for parts in of_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert sum(p.length for p in parts) <= 64
    assert len(of_sequence) * 64 * 0.9 < sum(p.length for p in pieces)


def test_pieces_nearly_fill_a_whole_fraction_of_a_sequence():
    for length in range(1, 5000):
        pieces = list(cut_lengths(length, 2048))
        assert sum(pieces) == length
        assert all(p >= 0.94 * (2048 // (2048 // p)) for p in pieces)


def brute_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_measures(spark):
    texts = [*ODD_TEXTS, "a b c d a b c", "a a a a", "#1 | $2\n#1 | $2\n\n\n"]
    measured = frame(spark, texts, m="clashing").withColumn("m", fertility.text_measures(spark, F.col("text"), vocabulary("piece_bpe_32k.model")))
    for row in measured.collect():
        assert tuple(row.m)[:5] == brute_measures(texts[row.doc_id] or "")
        assert 0 <= row.m.byte_share <= 1 and row.m.token_entropy >= 0


def test_bands_reject_repetition_and_spelled_out_text(spark):
    prose = " ".join(f"The {a} of the {b} was near the old {c}." for a, b, c in zip(
        "house garden river market bridge winter letter".split(), "mayor teacher doctor sailor farmer baker painter".split(),
        "church station harbour castle forest mill school".split()))
    texts = [prose, "the same words " * 40, "ᚠᚢᚦᚨᚱᚲ ᚷᚹᚺᚾᛁᛃ " * 40]
    band = fertility.Band(1.5, 8.0, 0.05, 4.0)
    kept = frame(spark, texts).withColumn("m", fertility.text_measures(spark, F.col("text"), vocabulary("piece_bpe_32k.model"))).select(
        "doc_id", fertility.in_band(F.col("m"), F.lit("en"), {"en": band}, band).alias("kept"))
    assert [r.kept for r in kept.orderBy("doc_id").collect()] == [True, False, False]


ORDINARY_PROSE = {
    "en": ["My sister lives in a small house near the river. Every morning she walks to the shop and buys bread, milk and a "
           "paper. When it rains, she takes the bus. In the evening we often sit in the kitchen, drink tea and talk about "
           "the day, the children and the news from home.",
           "The train was late again, so we waited in the cold and looked at the people on the other side. An old man was "
           "reading a book, and two boys shared an apple. After half an hour the lights came on and the doors opened. We "
           "found two seats by the window and put our bags under the table. Outside the fields were white, and smoke rose "
           "from the farms. My father told me how he had made the same journey when he was young, with one coat and no "
           "money."],
    "de": ["Meine Schwester wohnt in einem kleinen Haus am Fluss. Jeden Morgen geht sie in den Laden und kauft Brot, Milch und "
           "eine Zeitung. Wenn es regnet, nimmt sie den Bus. Am Abend sitzen wir oft in der Küche, trinken Tee und reden "
           "über den Tag, die Kinder und das Wetter. Dann gehe ich nach Hause.",
           "Der Zug kam wieder zu spät, also warteten wir in der Kälte und sahen den Leuten auf der anderen Seite zu. Ein alter "
           "Mann las ein Buch, und zwei Jungen teilten sich einen Apfel. Nach einer halben Stunde gingen die Lichter an. Wir "
           "fanden zwei Plätze am Fenster und stellten die Taschen unter den Tisch. Draußen waren die Felder weiß, und "
           "Rauch stieg von den Höfen auf. Mein Vater erzählte, wie er als Kind dieselbe Reise gemacht hatte."],
    "fr": ["Ma soeur habite une petite maison près de la rivière. Chaque matin, elle va au magasin et achète du pain, du lait et "
           "un journal. Quand il pleut, elle prend le bus. Le soir, nous sommes souvent dans la cuisine, nous buvons du thé "
           "et nous parlons de la journée, des enfants et du temps.",
           "Le train était encore en retard, alors nous avons attendu dans le froid en regardant les gens de l'autre côté. Un "
           "vieil homme lisait un livre et deux garçons partageaient une pomme. Après une demi-heure, les portes se sont "
           "ouvertes. Nous avons trouvé deux places près de la fenêtre et mis nos sacs sous la table. Dehors, les champs "
           "étaient blancs. Mon père m'a raconté comment il avait fait le même voyage quand il était jeune."],
    "es": ["Mi hermana vive en una casa pequeña cerca del río. Cada mañana va a la tienda y compra pan, leche y un periódico. "
           "Cuando llueve, toma el autobús. Por la noche nos sentamos en la cocina, bebemos té y hablamos del día, de los "
           "niños y del tiempo. Después vuelvo a mi casa y leo un poco.",
           "El tren llegó tarde otra vez, así que esperamos en el frío y miramos a la gente del otro lado. Un hombre viejo leía "
           "un libro y dos niños compartían una manzana. Después de media hora se abrieron las puertas. Encontramos dos "
           "asientos junto a la ventana y pusimos las bolsas debajo de la mesa. Fuera los campos estaban blancos. Mi padre "
           "me contó cómo había hecho el mismo viaje cuando era joven, con un abrigo y sin dinero."],
}


def test_bands_of_each_language_keep_short_ordinary_prose(spark):
    texts = [(lang, t, True) for lang, both in ORDINARY_PROSE.items() for t in both]
    texts += [(lang, " | ".join(t.split()), False) for lang, t, _ in texts]  # tables are no prose
    rows = spark.createDataFrame(texts, "lang string, text string, good boolean").withColumn(
        "m", fertility.text_measures(spark, F.col("text"), vocabulary("piece_bpe_32k.model")))
    judged = rows.select("*", (~fertility.base_failed(F.col("m")) & fertility.in_band(F.col("m"), F.col("lang"), PROSE_BANDS, OTHER_BAND)).alias("kept"))
    assert [r for r in judged.collect() if r.kept != r.good] == []


def checksummed(prefix: str, body: str) -> str:
    """A made-up token that carries a right checksum."""
    number, sign = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        sign = secret_scan.BASE62[digit] + sign
    return prefix + body + sign


# None of these is a real credential.
SECRET_TEXTS = [
    None, "", "password=abcdefghijkl", 'Api_Key": "abc/def+ghi=.-_" token: short', "secret=token=abcdefghijklmnop", "AKIAABCDEFGHIJKLMN AKIASHORT",
    "0123456789abcdef 0123456789ABCDEF deadbeefcafe", "TOKEN = 0123456789abcdef0123", "é🎉 passwd:aaaaaaaaaaaaaa", "ſecret=abcdefghijklmnop",
    checksummed("ghp_", "a1B2" * 7 + "zz"), checksummed("ghp_", "a1B2" * 7 + "zz")[:-1] + "!", "ghp_" + "zY" * 18, "feed " * 2000 + "apikey:abcdefghijkl",
]


def test_secrets_equal_a_plain_scan(spark):
    found = frame(spark, SECRET_TEXTS, spans="clashing").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s")).collect()
    for row in found:
        text = SECRET_TEXTS[row.doc_id] or ""
        plain = sorted((m.start(), i, m.end()) for i, kind in enumerate(secret_scan.KINDS) for m in kind.pattern.finditer(text) if kind.holds(m))
        assert [(s.start, s.kind, s.end) for s in row.s] == [(a, secret_scan.KINDS[i].name, b) for a, i, b in plain]
    assert [s.kind for s in found[10].s] == ["hosting"]
    assert not found[12].s  # wrong checksum


def test_masked_secrets_leave_the_rest(spark):
    masked = [r.m for r in frame(spark, SECRET_TEXTS).orderBy("doc_id").select(secret_scan.mask_secrets(F.col("text"), "#").alias("m")).collect()]
    assert masked[:3] == [None, "", "#"]
    assert masked[6] == "# 0123456789ABCDEF deadbeefcafe"
    assert masked[7] == "#"


def test_empty_tables(spark):
    nothing = frame(spark, [])
    assert pack_documents(nothing, vocabulary("byte_bpe_50k.json")).count() == 0
    assert nothing.select(secret_scan.secret_spans(F.col("text"))).count() == 0
    assert nothing.select(bpe_round_trip(spark, F.col("text"), vocabulary("word_bpe_49k.json"))).collect() == []
    assert nothing.select(fertility.text_measures(spark, F.col("text"), vocabulary("piece_bpe_32k.model"))).collect() == []
