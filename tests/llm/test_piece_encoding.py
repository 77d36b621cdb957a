"""Piece encoding by parts against the model's own encoding of whole texts. All texts are made up for the test."""

import random
import string

from silverline.llm import piece_encoding as pe


def test_parts_equal_whole_texts_and_decode_exactly(spark):
    data = pe.read_model()
    rng = random.Random(6)
    texts = [None, "", " ", "   a", "a" * 150, "\n\n x", "\U0001F600\U0001F600 é", "<s> </s> <0x41>", "a" + " " * 60 + "b ", " " * 70]
    texts += ["".join(rng.choice(["the ", "ing", "tion", "é", "\n", " ", "     ", "q", "Zx", "\U0001F680", "ouen "]) for _ in range(rng.randrange(1, 90)))
              for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, ids string, part int")
    ids, back, most = {}, {}, 0
    for r in pe.decode(pe.encode(docs, data, part=23), data).orderBy("row.doc_id", "part").collect():
        ids.setdefault(r["row"].doc_id, []).extend(r.ids)
        back[r["row"].doc_id] = back.get(r["row"].doc_id, "") + r.text
        most = max(most, r.part)
    assert most > 3
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert ids == {i: pe.PieceModel(data).processor.encode(t or "") for i, t in enumerate(texts)}


def test_texts_without_spaces_are_cut_too(spark):
    data = pe.read_model()
    rng = random.Random(3)
    alphabets = {"ideographs": "".join(map(chr, range(0x4E00, 0x4F00))), "base64": string.ascii_letters + string.digits + "+/", "kana": "".join(map(chr, range(0x3041, 0x3090))),
                 "spaces and marks": " ▁\n\t.a"}
    texts = {name: "".join(rng.choice(letters) for _ in range(5000)) for name, letters in alphabets.items()} | {"one letter": "a" * 5000}
    parts = pe.encode(spark.createDataFrame(list(texts.items()), "doc_id string, text string"), data, part=100)
    ids, longest = {}, {}
    for r in pe.decode(parts, data).orderBy("row.doc_id", "part").collect():
        name = r["row"].doc_id
        ids.setdefault(name, []).extend(r.ids)
        longest[name] = max(longest.get(name, 0), len(r.text))
    assert ids == {name: pe.PieceModel(data).processor.encode(text) for name, text in texts.items()}
    assert longest.pop("one letter") == 5000  # pieces of any length could begin anywhere in it
    assert max(longest.values()) < 150


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab cd")] * 2, "doc_id int, text string")
    assert pe.encode(docs, pe.read_model()).count() == 2
    assert pe.encode(docs.limit(0), pe.read_model()).count() == 0
