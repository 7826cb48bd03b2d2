"""Encoding by the automaton compared with the tokenizers library."""

import random
import struct

from tokenizers import Tokenizer

from tradelake.llm.bpe import encode_and_decode, tokenizer_path

PIECES = ["a", "the", "ing", "tion", "aaa", "'s", "'LL", " ", "1", "23", "é", "é", "Σ", "ΑΣ", "İ", " ", "\x1c"]
PIECES += ["!!", "...", "<|endoftext|>", "<|start", "😀", "漢字", "٣", "\n", "_", "$$$", "hello", "hahaha", "\x00"]


def test_ids_and_text_equal_the_library(spark):
    draw = random.Random(7)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 12))) for _ in range(4000)]
    texts += ["".join(chr(draw.choice([draw.randint(33, 0x3000), draw.randint(0xE000, 0x1FFFF)])) for _ in range(5)) for _ in range(2000)]
    texts += [None, "", "a" * 2000, "word " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", encode_and_decode(spark, "text", tokenizer_path()).alias("coded")).collect()
    library = Tokenizer.from_file(tokenizer_path())
    library.no_truncation()
    library.no_padding()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.coded.ids) // 4}I", row.coded.ids)) == want, ascii(texts[row.doc_id])
        assert row.coded.text == library.decode(want, skip_special_tokens=False)
