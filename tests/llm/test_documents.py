"""Document operators against brute force on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from epiframe.llm import (byte_pairs, exact_copies, jobs, language, mixing, packing, page_text, piece_counts, repeats,
                          simhash, token_files)
from epiframe.llm.byte_pairs import UnitEncoder, encoder
from epiframe.sources.workspace import fresh_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, start long, name string"


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    passage, base = words(1, 60), words(2, 120)
    return {1: None, 2: "", 3: " \t\n", 4: words(3, 9000), 5: base, 6: base, 7: base + " end", 8: base.replace(" ", "\n", 5),
            9: f"{words(4, 50)} {passage} {words(5, 50)}", 10: f"{passage} {words(6, 30)}", 11: "é ü 日本  <|endoftext|> it's\n\n x",
            12: "ab" * 400, 13: "!!! 123", 14: "Word", 15: "word"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}" if i > 2 else None, 7, "clash") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return {i: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4") for i, text in texts.items()}


def test_encoder_equals_the_tokenizer(texts, ids):
    assert [x + bytes(4) for x in encoder(TOKENIZER).encode(list(texts.values()))] == [x.tobytes() for x in ids.values()]


def test_encoder_with_a_full_cache(texts, ids, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_CACHED_UNITS", 5)
    small = UnitEncoder(TOKENIZER)
    for _ in range(3):
        for i, text in texts.items():
            assert small.encode([text])[0] + bytes(4) == ids[i].tobytes()


def test_encoder_cuts_where_the_tokenizer_does():
    rng, tokenizer = random.Random(8), Tokenizer.from_file(TOKENIZER)
    parts = [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000", *"aZéÿ×÷ßжλ日à»…😀", *".,;:!?*#$%&|'<>-_09²", "'s", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    expected = [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder(TOKENIZER).encode(texts) == expected
    assert encoder(TOKENIZER).encode(["", None]) == [b"", b""] and encoder(TOKENIZER).encode([]) == []


def test_large_vocabularies_are_merged_once():
    known, merged = UnitEncoder(TOKENIZER), []
    merge = known._merged
    known._merged = lambda units: merged.extend(units) or merge(units)
    text = " " + " ".join(map("".join, itertools.islice(itertools.product("abcdefghijklm", repeat=5), 300_000)))
    first, again = (known.encode([text], token_files.KNOWN_UNITS) for _ in range(2))
    assert first == again and len(merged) == 300_000


def test_packing_places_every_token_once(docs, ids):
    rows = packing.pack_documents(docs).toPandas()
    for row in rows.itertuples():
        assert row.tokens == ids[row.doc_id][row.start:row.start + row.length].tobytes()
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert list(pieces.offset) == list(np.cumsum(pieces.length) - pieces.length) and pieces.length.sum() <= 2048
    assert all(len(ids[i]) > 2048 for i in rows[rows.piece > 0].doc_id)


def test_open_sequences_take_the_tightest_and_close_the_fullest():
    packed = packing.OpenSequences(10, limit=2)
    assert [packed.place(x) for x in (6, 7, 3)] == [(0, 0), (1, 0), (1, 7)]
    assert [packed.place(x) for x in (5, 8, 2)] == [(2, 0), (3, 0), (0, 6)]  # sequence 3 was the fullest of three


def test_token_files_round_trip(spark, docs, ids):
    path = fresh_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path)
    start = 0
    for row in sorted(token_files.read_token_files(spark, path).collect()):
        assert (row.start, row.n_tokens, bytes(row.tokens)) == (start, len(ids[row.doc_id]), ids[row.doc_id].tobytes())
        start += row.n_tokens
    assert start == sum(map(len, ids.values()))


@pytest.mark.parametrize("count", [0, 1, 4, 5, 1000])
def test_variable_length_code(count):
    values = (2 ** (np.random.default_rng(count).random(count) * 32)).astype("<u4")
    assert (token_files.decode_values(*token_files.encode_values(values), count) == values).all()


def test_exact_copies(docs, texts):
    bare = {i: "".join((text or "").split()) for i, text in texts.items()}
    for row in exact_copies.exact_copies(docs).collect():
        group = [i for i in bare if bare[i] == bare[row.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(bare[row.doc_id].encode()).hexdigest()
        assert tuple(row) == (row.doc_id, keep, len(group), keep == row.doc_id, digest)


def test_fingerprint_links(spark, docs, texts):
    prints = {i: simhash.fingerprint(text) for i, text in texts.items()}
    assert prints[1] == prints[2] == prints[3] == 0 and prints[14] == prints[15]
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in values for _ in range(6)]
    table = spark.createDataFrame([(i, v - 2 ** 64 if v >> 63 else v) for i, v in enumerate(values)], "id long, fingerprint long")
    expected = {(a, b) for b in range(len(values)) for a in range(b) if (values[a] ^ values[b]).bit_count() <= 3}
    assert {tuple(row) for row in simhash.close_pairs(table).collect()} == expected
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).collect()}
    assert found[6] == found[5] == 5 and found[3] == 1 and found[4] == 4


@pytest.mark.parametrize("most_stretches", [1000, 1])
def test_repeats_equal_brute_force(docs, texts, most_stretches):
    data, seen = {i: (text or "").encode() for i, text in texts.items()}, {}
    for text in data.values():
        for at in range(len(text) - 199):
            seen[text[at:at + 200]] = seen.get(text[at:at + 200], 0) + 1
    for row in repeats.remove_repeats(docs, most_stretches=most_stretches).collect():
        text = data[row.doc_id]
        covered = {b for at in range(len(text) - 199) if seen[text[at:at + 200]] > 1 for b in range(at, at + 200)}
        assert bytes(row.kept) == bytes(x for i, x in enumerate(text) if i not in covered)
        assert sum(span.end - span.start for span in row.spans) == len(covered)


def test_languages(spark, sf001):
    found = jobs.document_languages(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    held_out = found.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.97 and found.where("score < 0 or score > 1").isEmpty()


def test_texts_without_letters_have_no_language(docs):
    found = {row.doc_id: row.lang_pred for row in language.identify_languages(docs, language.learn_profiles(docs)).collect()}
    assert [i for i, name in found.items() if name == "und"] and {found[i] for i in (1, 2, 3, 13)} == {"und"} != {found[5]}


def test_schedule_stays_within_one_block_of_the_weights():
    slots = mixing.quotas({"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.0}, 200)
    done = dict.fromkeys(slots, 0)
    for now, (name, block) in enumerate(mixing.schedule(slots), 1):
        assert block == done[name]
        done[name] += 1
        assert all(abs(done[x] - now * slots[x] / 200) < 1 for x in slots)
    assert done == slots


def test_mixture_keeps_every_row(docs):
    mixed = mixing.mix_sources(docs, {"s1": 2.0, "s2": 1.0}, block_chars=100).toPandas()
    assert sorted(mixed.doc_id) == list(range(1, 16)) and mixed.mix_slot.notna().all()


def test_piece_counts_equal_the_unigram_model(docs, texts):
    scores = {"▁": -3.0, "▁a": -4.1, "b": -3.3, "ab": -4.7, "a": -3.9, "ba": -5.2, "▁ab": -5.05, "bab": -6.13}
    model = models.Unigram([("<unk>", -50.0), *scores.items()], 0, False)
    counter = piece_counts.PieceCounter(scores)
    sample = ["a", "ab", "abab", "abba", "bbbaab", "babab", "aab"]
    assert [n for _, n in counter.count(sample)] == [len(model.tokenize("▁" + word)) for word in sample]
    rows = {row.doc_id: row for row in piece_counts.count_pieces(docs).collect()}
    assert {i: row.n_words for i, row in rows.items()} == {i: len((text or "").split()) for i, text in texts.items()}
    assert rows[1].n_tokens == 0 < rows[11].n_tokens


def test_page_text(spark):
    menu = '<div class="top">Our site</div>'
    rows = [(i, f"http://a.b/{i}", f"{menu}<div><p>Story {i} &lt;x&gt;&nbsp;{'y' * i}</p>m<b>o</b>re {i}</div><p>Rights reserved</p>")
            for i in range(5)]
    rows += [(10, None, None), (11, "u", ""), (12, "u", """<title>t</title><script>var a="</p>";</script><nav>menu</nav><article><h1>Head
        line</h1><p>one<p>two<br>three<div class="comments"><article>a reader</article></div><footer>foot</footer>""")]
    found = {row.page_id: row.text for row in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} <x> {'y' * i} more {i}".replace("  ", " ") for i in range(5)} | {
        10: "", 11: "", 12: "Head line one two three"}


def test_a_site_of_one_unmarked_page_keeps_its_text(spark):
    pages = spark.createDataFrame([(1, "http://lone.example/", "<div><p>Only page</p>of its site</div>")],
                                  "page_id long, url string, html string")
    assert [row.text for row in page_text.extract_text(pages).collect()] == ["Only page of its site"]


def test_wrappers_named_like_asides_keep_their_article(spark):
    article = "<article><p>The story</p><form>Sign up</form></article>"
    wrapped = [f'<div class="layout has-sidebar">{article}<p>More</p></div>', f'<div class="no-sidebar">{article}</div>',
               f"<form action='/'>{article}<p>More</p></form>", f'<div class="sidebar-grid">{article}</div>',
               f'{article}<div class="related"><article>Another story</article></div>',
               f'{article}<div class="comments"><article>A reader</article></div>']
    pages = spark.createDataFrame([(i, f"http://{i}.example/", page) for i, page in enumerate(wrapped)],
                                  "page_id long, url string, html string")
    assert {row.page_id: row.text for row in page_text.extract_text(pages).collect()} == dict.fromkeys(range(6), "The story")


def test_articles_lose_what_their_site_repeats(spark):
    pages = [(i, f"http://a.example/{i}", f'<main><div class="box">Read us every day</div><p>Story {i}</p></main><i>Our site</i>')
             for i in range(5)]
    pages += [(5, "http://a.example/5", "<p>Story 5</p><i>Our site</i>"), (6, "http://a.example/6", pages[0][2])]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {i: f"Story {i}" for i in range(6)} | {6: "Story 0"}


def test_articles_keep_parts_named_for_their_subject(spark):
    body = ('<h2 id="social-effects">Effects</h2><p class="ad-hoc">Ad hoc</p><section id="related-work">Earlier work</section>'
            '<h3 class="header">Banner ads</h3>')
    asides = '<div class="ad-slot">Buy</div><p class="ad">Buy</p><div id="comments">First!</div><section class="related">More</section>'
    pages = spark.createDataFrame([(1, "http://a.example/", f"<article>{body}{asides}</article>")], "page_id long, url string, html string")
    assert [row.text for row in page_text.extract_text(pages).collect()] == ["Effects Ad hoc Earlier work Banner ads"]


def test_articles_keep_headings_and_bylines_that_recur(spark):
    page = '<article><h2>Background</h2><p class="byline">By A. Writer</p><p>Story {}</p><div class="box"><p>Read us daily</p></div></article>'
    pages = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)]
    pages += [(10 + i, f"http://b.example/{i}", f'<article><div class="by">By A. Writer</div><p>Story {i}</p></article>') for i in range(2)]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {i: f"Background By A. Writer Story {i}" for i in range(6)} | {
        10 + i: f"By A. Writer Story {i}" for i in range(2)}


@pytest.mark.parametrize("function", [
    packing.pack_documents, exact_copies.exact_copies, simhash.near_duplicates, repeats.remove_repeats, mixing.mix_sources,
    piece_counts.count_pieces, lambda docs: language.identify_languages(docs, language.learn_profiles(docs))])
def test_empty_tables(docs, function):
    assert function(docs.where("false")).collect() == []


def test_checksums_of_packed_pieces(spark, sf0001):
    rows = jobs.packed_sequences(spark, sf0001).limit(3).collect()
    docs = {row.doc_id: row.text for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in rows:
        ids = (encoder(TOKENIZER).encode([docs[row.doc_id]])[0] + bytes(4))[4 * row.start:4 * (row.start + row.length)]
        assert zlib.crc32(ids) == row.ids_crc32
