"""Token ids of whole texts, by a tokenizer file with 16-bit ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

#: Texts with a special token, or with characters that need more than lower case, go through the whole tokenizer.
SPECIAL = "<\\||[^\\x00-įı-ſ‐-‧€]"
LETTERS, DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-ſ", "0-9\xb2\xb3\xb9\xbc-\xbe"
#: What the tokenizer cuts from the letters around it, and white space beyond ASCII.
CUTS = f"('(?:s|t|re|ve|m|ll|d)|[{DIGITS}]|[^\t-\r \x85\xa0{LETTERS}{DIGITS}]+)|[\x85\xa0]"
#: The visible characters by which the model reads bytes: those of hidden ones follow each other from U+0100.
HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
VISIBLE = np.arange(256, dtype="<u2")
VISIBLE[HIDDEN] = np.arange(0x100, 0x100 + len(HIDDEN))
VISIBLE[0x20] = 0x20  # blanks stand between words
#: The last token of each word ends with this.
WORD_END = "</w>"
#: Longer words, such as encoded data, aren't remembered; so many others are.
LONG_WORD, KNOWN_WORDS = 40, 1_000_000
#: Texts are taken in parts of about so many bytes, new words by so many: the model needs about 1 kB for each.
PART_BYTES, WORDS_AT_ONCE = 2**23, 10_000
NOTHING = pa.scalar(b"", pa.large_binary())


class WordIds(dict):
    """Ids of words as bytes, each worked out when it is first asked for.

    When it holds very many, the later half goes: frequent words come early.
    """

    def __init__(self, tokenizer: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        self.ends = np.zeros(2**16, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def _encode(self, words: list[str]) -> list[bytes]:
        """Many words go through the model as one text; its ids are cut where a word ends."""
        found = []
        for i in range(0, len(words), WORDS_AT_ONCE):
            text = VISIBLE[np.frombuffer(" ".join(words[i : i + WORDS_AT_ONCE]).encode(), np.uint8)].tobytes().decode("utf-16-le")
            ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2")
            ends = (2 * np.flatnonzero(self.ends[ids]) + 2).tolist()
            data = ids.tobytes()
            found += [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return found

    def of_words(self, words: list[str]) -> list[bytes]:
        """The ids of different words, none with white space or a place to cut."""
        found = list(map(self.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._encode([words[i] for i in new]), strict=True):
            found[i] = ids
            if len(words[i]) <= LONG_WORD:
                self[words[i]] = ids
        while len(self) > KNOWN_WORDS:
            for _ in range(len(self) // 2):
                self.popitem()
        return found

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """The ids of each text. Each different word is looked up once."""
        texts = texts.cast(pa.large_string())
        special = pc.match_substring_regex(texts, SPECIAL)
        plain = pc.utf8_lower(pc.if_else(special, "", texts))
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(plain, CUTS, r" \1 "))
        coded = words.flatten().dictionary_encode()
        known = pa.array(self.of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        ids = pc.binary_join(pa.ListArray.from_arrays(words.offsets, known.take(coded.indices)), NOTHING)
        if special.true_count:
            whole = self.tokenizer.encode_batch_fast(texts.filter(special).to_pylist(), add_special_tokens=False)
            ids = pc.replace_with_mask(ids, special, pa.array([np.array(x.ids, "<u2").tobytes() for x in whole], pa.large_binary()))
        return ids

    def of(self, text: str) -> bytes:
        return self.of_texts(pa.array([text]))[0].as_py()


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """One per Python worker: the tasks that follow each other there share what is known."""
    return WordIds(tokenizer)


def _encode(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = pa.scalar(np.array([end_id], "<u2").tobytes(), pa.large_binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(tokenizer)
        for batch in batches:
            size = max(1, len(batch) * PART_BYTES // (batch.nbytes + 1))
            for i in range(0, len(batch), size):
                part = batch.slice(i, size)
                ids = pc.binary_join_element_wise(known.of_texts(part.column("text")), end, NOTHING)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids.cast(pa.binary())], ["doc_id", "ids"])
        # Python workers outlive their tasks: what Arrow keeps for later arrays would stay taken in other jobs.
        pa.default_memory_pool().release_unused()

    return run


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text): the ids and ``end_id`` as little-endian 16-bit numbers."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _encode(tokenizer, end_id), f"doc_id {kind}, ids binary"
    )
