"""Text operators against brute-force versions, on small made-up texts with odd rows among them."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from placement_analytics.llm import domain, languages, licences, mixing, packing, quality, simhash, tokenfiles
from placement_analytics.llm.graph import star_links
from placement_analytics.llm.tokens import TextEncoder
from placement_analytics.llm.workspace import Workspace

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, copies int, size string"
# Invented words of two invented languages.
NORTH = ["skall", "fjord", "brann", "høyt", "vinter", "skog", "strøm", "berg", "havn", "lys"]
SOUTH = ["caldo", "mareza", "solina", "tierro", "vientu", "noche", "plaiya", "arenosa", "rio", "lunita"]


def prose(words, count, seed):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(words) + chosen.choice(["", "", "", "a", "en"]) for _ in range(count)) + "."


def rows():
    out = []
    for i in range(120):
        words, lang = (NORTH, "no") if i % 2 else (SOUTH, "so")
        out.append((i, prose(words, 40 + i, i), lang, f"s{i % 3}", i, "x"))
    long = prose(NORTH, 9000, 1000)
    out += [(200, long, "no", "s0", 0, None), (201, long + " end", None, None, 0, None)]
    out += [(202, None, None, None, None, None), (203, "", "so", "s1", None, None), (204, " \n\t", "so", None, None, None), (205, "12 !! 34", "no", "s9", 1, "y")]
    out += [(206, out[7][1], "no", "s1", 1, "y"), (207, out[7][1], "no", "s1", 1, "y")]
    return out


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def reference_ids(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows()}


def test_pieces_restore_every_document(documents, nothing):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.pack(documents, path).collect()
    restored = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = restored.setdefault(p.doc_id, [])
        assert p.start == len(ids) and p.offset == 0 and p.length & (p.length - 1) == 0 and p.length <= 4096
        ids += np.frombuffer(p.ids, "<u4").tolist()
    assert restored == reference_ids("word_bpe_49k.json")
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert packing.pack(nothing, path).count() == 0
    with pytest.raises(ValueError):
        packing.pack(documents, path, longest=1000)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_with_odd_characters_encode_as_a_whole(name):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, name)
    whole = Tokenizer.from_file(path)
    texts = ["a\0b \0 c\0", "\0", " \0\0", "e\u0301 \u0301x\n\n  y", "", None, "<|endoftext|> It's<|endoftext|>10%", "\u3000Ünï\u00a0code  "]
    expected = [whole.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    encoder = TextEncoder(path, 2)
    # The second time everything is remembered.
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_are_not_normalized_one_by_one(name):
    encoder = TextEncoder(f"{TOKENIZERS}/{name}", 2)
    texts = [prose(NORTH, 200, 1), prose(SOUTH, 200, 2).replace(" ", ", "), "Été über\nÀ la, ÿ! Straße"]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    slowly = []

    class Noted:
        def encode_batch_fast(self, pieces, **options):
            slowly.extend(pieces)
            return tokenizer.encode_batch_fast(pieces, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Noted()
    assert encoder.encode(texts) == [np.array([*e.ids, 2], "<u4").tobytes() for e in whole]
    assert set(slowly) <= set(".,;:!?")


def test_ids_are_coded_once_for_ordering(documents, scratch, monkeypatch, capsys):
    spread = type(documents).repartitionByRange

    def explained(self, *columns):
        self.explain()
        return spread(self, *columns)

    monkeypatch.setattr(type(documents), "repartitionByRange", explained)
    tokenfiles.write(documents, f"{TOKENIZERS}/byte_bpe_50k.json", f"{scratch}/a")
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "MapInArrow" not in plan


def test_token_files_round_trip(spark, documents, nothing, scratch):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenfiles.write(documents, path, f"{scratch}/a")
    start = 0
    expected = reference_ids("byte_bpe_50k.json")
    for r in sorted(tokenfiles.read(spark, f"{scratch}/a").collect(), key=lambda r: r.doc_id):
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(expected[r.doc_id]), expected[r.doc_id])
        start += r.n_tokens
    tokenfiles.write(nothing, path, f"{scratch}/b")
    assert tokenfiles.read(spark, f"{scratch}/b").count() == 0


def test_code_lengths_are_short_and_complete():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    free = tokenfiles.code_lengths(counts, 18)
    # The Huffman code of Fibonacci counts is one long chain.
    assert free.tolist() == [0, 10, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1]
    short = tokenfiles.code_lengths(counts, 5)
    assert short.max() <= 5 and sum(2.0 ** -int(n) for n in short[1:]) == 1


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(documents, nothing):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows()}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert found == {i: (prints[i], root[i]) for i in prints}
    kept = simhash.keep_one(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i in root if root[i] == i}
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("max_bits", [2, 3])
def test_every_close_pair_of_fingerprints_is_connected(spark, max_bits):
    chosen = random.Random(4)
    prints = set()
    for _ in range(60):
        one = chosen.getrandbits(64)
        prints |= {one, one ^ sum(1 << b for b in chosen.sample(range(64), max_bits)), one ^ sum(1 << b for b in chosen.sample(range(64), max_bits + 3))}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), max_bits).collect()
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]

    def groups(pairs):
        return dict(zip(*(part.tolist() for part in star_links(*np.array(pairs, np.int64).T))))

    # Links need not join every close pair directly, but must connect the same fingerprints.
    assert len(close) >= 60 and groups(links) == groups(close)


def test_languages_of_unseen_texts(documents, nothing):
    found = {r.doc_id: r for r in languages.identify(documents).collect()}
    for doc_id, text, lang, *_ in rows():
        r = found[doc_id]
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert r.lang_pred == (("no" if doc_id > 199 else lang) if any(map(str.isalpha, text or "")) else "und")
    assert languages.identify(nothing).count() == 0
    kept = languages.keep_identified(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(found) - {202, 203, 204, 205}


def test_switched_languages_share_the_score():
    model = languages.train([prose(w, 200, i) for i in range(10) for w in (NORTH, SOUTH)], ["no", "so"] * 10)
    (name,), (share,) = model.predict([prose(NORTH, 60, 77) + " " + prose(SOUTH, 30, 78)])
    assert name == "no" and abs(share - 2 / 3) < 0.05


def test_mix_meets_targets(documents, nothing):
    taken = mixing.mix(documents).collect()
    assert sorted(taken) == sorted(mixing.mix(documents.repartition(5)).collect())
    sizes = {r[0]: len((r[1] or "").encode().split()) for r in rows()}
    assert {r.doc_id: r.size for r in taken} == sizes and max(r.copies for r in taken) <= 2
    by_source = {r[0]: r[3] for r in rows()}
    targets = {by_source[r.doc_id]: r.target for r in taken}
    # Sources s0, s1, s2, s9 and null weigh 3, 1, 2, 3 and 1.
    totals = {s: sum(n for i, n in sizes.items() if by_source[i] == s) for s in targets}
    weights, full = dict(zip(["s0", "s1", "s2", "s9", None], [3, 1, 2, 3, 1])), set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * totals[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and level * w > 2 * totals[s]}
        if not over:
            break
        full |= over
    assert targets == pytest.approx({s: 2 * totals[s] if s in full else level * w for s, w in weights.items()})
    for source, target in targets.items():
        own = [r for r in taken if by_source[r.doc_id] == source]
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in taken)
    assert mixing.mix(nothing).count() == 0


def test_licences_named_in_texts(spark):
    texts = {
        1: "!! Released under the MIT License.",
        2: "apache license and CC-BY, cc by",
        3: "This work is licensed under the GNU General Public License, version 3.",
        4: "mit the license by cc general public license",
        5: None,
        6: "",
        7: "éé apache-licensed",
    }
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n_words int")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licences.scan(frame).collect()}
    assert found == {
        1: (5, 1, 3, 3, "mit", "mit"),
        2: (7, 3, 0, 5, "apache,cc-by", "apache,cc-by"),
        3: (12, 1, 6, 6, "gpl", "gpl,gpl-3.0"),
        4: (8, 0, None, None, "", ""),
        5: (0, 0, None, None, "", ""),
        6: (0, 0, None, None, "", ""),
        7: (3, 0, None, None, "", ""),
    }
    assert licences.scan(frame.limit(0)).count() == 0


def test_every_key_phrase_of_a_notice_counts(spark):
    # Made-up notices: key phrases within other words than the usual ones, then every notice's key phrase on its own.
    texts = ["Permission is hereby granted, free of charge, to everyone", "Released under the Mozilla Public License 2.0", "the public Mozilla license"]
    texts += [key for _, key, _ in licences.NOTICES]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan(frame).collect()}
    assert [(found[i].labels, found[i].score) for i in range(3)] == [("mit", 8 / 16), ("mpl-2.0", 4 / 17), ("", 0)]
    for i, (_, _, label) in enumerate(licences.NOTICES, 3):
        assert label in found[i].labels.split(",") and found[i].score > 0


def test_notices_equal_a_search_at_every_word(spark):
    # Made-up texts: scraps of notices among other licence words.
    draw = random.Random(8)
    known = licences.templates()
    some = sorted({w for t in known for w in t.words})
    texts = []
    for _ in range(150):
        scraps = [draw.choice(known).words for _ in range(3)] + [tuple(draw.choices(some, k=9))]
        texts.append([w for scrap in scraps for w in scrap[draw.randrange(4) : draw.randrange(5, 30)]])
    expected = {}
    for i, words in enumerate(texts):
        labels, score = set(), 0
        for t in known:
            for at in range(len(words)):
                if tuple(words[at : at + len(t.key)]) == t.key:
                    start = at - t.key_at
                    held = sum(0 <= start + n < len(words) and words[start + n] == w for n, w in enumerate(t.words))
                    labels.add(t.label)
                    score = max(score, licences.PHRASE_SCORE if t.phrase else held / len(t.words))
        expected[i] = ",".join(sorted(labels)), pytest.approx(score)
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: (r.labels, r.score) for r in licences.scan(frame).collect()} == expected
    # The end of a licence without its opening lines.
    tail = "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."
    assert licences.scan(spark.createDataFrame([(1, tail)], "doc_id long, text string")).first().labels == "mit"


def test_quality_of_unseen_texts(spark):
    texts = [(i, prose(NORTH, 50 + i, i) if i % 2 else prose(NORTH, 50 + i, i).upper().replace(" ", "!! "), i % 2) for i in range(300)]
    texts += [(1000, None, None), (1001, "", 1)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    scored = {r.doc_id: r for r in quality.assess(frame.drop("quality"), frame).collect()}
    held_out = [scored[i].predicted == label for i, _, label in texts[:300] if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean(held_out) > 0.95 and all(0 <= r.score <= 1 for r in scored.values()) and len(scored) == 302
    unlabelled = quality.assess(frame.drop("quality"), frame.limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_domain_scores_order_texts(spark, documents, nothing):
    target = documents.where("lang = 'no' and doc_id < 60").select("doc_id")
    scores = {r.doc_id: r.score for r in domain.score(documents, target).collect()}
    unseen = [i for i in range(60, 120)]
    assert max(scores[i] for i in unseen if i % 2) < min(scores[i] for i in unseen if not i % 2)
    assert scores[202] == scores[203] == 0
    assert {r.score for r in domain.score(documents, nothing).collect()} == {0.0}
    assert domain.score(nothing, target).count() == 0


def test_domain_texts_stay_in_place_while_they_are_counted(spark, monkeypatch, capsys):
    documents = spark.createDataFrame([(i, prose(NORTH, 20, i)) for i in range(100)], "doc_id long, text string")
    save = Workspace.save

    def explained(self, frame, *args, **options):
        frame.explain("formatted")
        return save(self, frame, *args, **options)

    monkeypatch.setattr(Workspace, "save", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        domain.score(documents, documents.where("doc_id < 60"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    assert moved and not [columns for columns in moved if "text" in columns]


def plain_losses(texts, counted, scale):
    """Mean loss per letter of every text under a model counted in dictionaries over some of them."""
    grams, histories = Counter(), Counter()
    spots = {i: [[("\x02" * 3 + text)[at + 3 - n : at + 4] for n in range(4)] for at in range(len(text))] for i, text in texts.items()}
    for i in counted:
        for ends in spots[i]:
            grams.update(ends)
            histories.update((len(end), end[:-1]) for end in ends)
    means = {}
    for i, own in spots.items():
        loss = 0
        for ends in own:
            chance = 1 / 256
            for end in ends:
                chance = (grams[end] * scale + 4 * chance) / (histories[len(end), end[:-1]] * scale + 4)
            loss -= np.log(chance)
        means[i] = loss / len(own)
    return means


def test_domain_losses_keep_all_letter_sequences_apart(spark):
    # Made-up texts of random letters out of thousands, so that nearly every sequence is a new one.
    chosen = random.Random(5)
    texts = {i: "".join(chr(0x4E00 + chosen.randrange(9000)) for _ in range(2000)) for i in range(60)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    target = range(20)
    found = {r.doc_id: r for r in domain.score(frame, frame.where("doc_id < 20")).collect()}
    assert {i: r.target_loss for i, r in found.items()} == pytest.approx(plain_losses(texts, target, 1))
    assert {i: r.background_loss for i, r in found.items()} == pytest.approx(plain_losses(texts, texts, 1 / 3))
