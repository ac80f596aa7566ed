"""A common interface to ``tokenizers`` and ``sentencepiece`` for token counts, ids and boundaries.

A *boundary* is a (token index, character offset) pair at which the text can be split safely,
because tokenization after that point does not depend on the preceding text.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import SparkSession

Boundaries = list[tuple[int, int]]

_REMEMBERED_WORDS = 1_000_000
_KEPT_WORDS = 750_000
_MAX_CACHED_WORD_LENGTH = 32
_PROBE_STRINGS = (
    "",
    "a",
    "The",
    "7",
    ".",
    "'s",
    "e",
    "\u0301",
    "Σ",
    "字",
    "\n",
    " ",
    "\t",
)


class JsonEncoder:
    """Wrapper for a ``tokenizers`` model. Boundaries fall at the start of each pre-token."""

    def __init__(self, tokenizer, word_counts: dict[str, int] | None):
        self._tokenizer = tokenizer
        self._word_counts = word_counts

    @classmethod
    def load(cls, content: bytes) -> tuple:
        """Parse the contents of a ``.json`` file and return the constructor arguments."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer, {} if cls(tokenizer, None)._spaces_only_separate() else None

    @property
    def reach(self) -> int:
        """The number of characters next to a split that may belong to a truncated special token."""
        return max(map(len, self._special_strings()), default=0)

    @property
    def drops_spaces(self) -> bool:
        """Whether the text on each side of a space can be encoded independently."""
        return self._word_counts is not None

    def _special_strings(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _spaces_only_separate(self) -> bool:
        """Check that spaces are pure delimiters: they emit no token and no token spans one."""
        special_tokens = self._special_strings()
        if self._tokenizer.pre_tokenizer is None or any(
            " " in token for token in special_tokens
        ):
            return False
        return all(
            self._encode(f"{left} {right}").ids
            == self._encode(left).ids + self._encode(right).ids
            for left, right in product((*_PROBE_STRINGS, *special_tokens[:2]), repeat=2)
        )

    def count(self, text: str) -> int:
        """Count the tokens in ``text``, caching per-word counts if spaces are pure delimiters."""
        cache = self._word_counts
        if cache is None:
            return len(self._encode(text))
        if len(cache) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(len(cache) - _KEPT_WORDS):
                cache.popitem()
        total = 0
        for word in text.split(" "):
            if (n_tokens := cache.get(word)) is None:
                n_tokens = len(self._encode(word))
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    cache[word] = n_tokens
            total += n_tokens
        return total

    def tokens(self, text: str) -> tuple[list[int], Boundaries]:
        """Return the token ids and their boundaries."""
        encoding = self._encode(text)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        word_starts = (
            i for i in range(1, len(word_ids)) if word_ids[i] != word_ids[i - 1]
        )
        return encoding.ids, [(i, offsets[i][0]) for i in word_starts]


class SentencePieceEncoder:
    """Wrapper for a ``sentencepiece`` model. Boundaries fall at the start of each run of spaces."""

    _SPACE = "▁"
    drops_spaces = False

    def __init__(self, processor, reach: int, splits_at_spaces: bool):
        self._processor = processor
        self.reach = reach
        self._splits_at_spaces = splits_at_spaces

    @classmethod
    def load(cls, content: bytes) -> tuple:
        """Parse the contents of a ``.model`` file and return the constructor arguments."""
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        pieces = processor.id_to_piece(list(range(len(processor))))
        splits_at_spaces = not any(
            cls._SPACE in piece.lstrip(cls._SPACE) for piece in pieces
        )
        return processor, max(map(len, pieces)), splits_at_spaces

    def count(self, text: str) -> int:
        """Count the tokens in ``text``."""
        return len(self._processor.encode(text))

    def tokens(self, text: str) -> tuple[list[int], Boundaries]:
        """Return the token ids and boundaries. Models with multi-word pieces have no boundaries."""
        encoding = self._processor.encode_as_offset_mapping(text)
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        return encoding["ids"], [
            (i, offsets[i][0])
            for i in range(1, len(pieces) if self._splits_at_spaces else 0)
            if pieces[i].startswith(self._SPACE)
            and not pieces[i - 1].endswith(self._SPACE)
        ]


Encoder = JsonEncoder | SentencePieceEncoder


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Load a tokenizer file once, broadcast it, and return an encoder factory for use in tasks."""
    encoder_cls = {"json": JsonEncoder, "model": SentencePieceEncoder}.get(
        path.rpartition(".")[2]
    )
    if encoder_cls is None:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    content = spark.read.format("binaryFile").load(path).first()["content"]
    broadcast_args = spark.sparkContext.broadcast(encoder_cls.load(bytes(content)))
    return lambda: encoder_cls(*broadcast_args.value)
