"""Reference tokenizer libraries whose token IDs the operators must reproduce."""

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from reelmill.llm.chunks import SPLIT_PATTERN, resolve_tokenizer_path
from reelmill.llm.queries import load_multilingual_vocabulary

VOCABULARY = load_multilingual_vocabulary()
TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)

_TIKTOKEN_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={}
)


def encode_packed_ids(text):
    """Encode text with the multilingual vocabulary as packed little-endian uint32 token IDs."""
    return np.array(_TIKTOKEN_ENCODING.encode_ordinary(text), "<u4").tobytes()
