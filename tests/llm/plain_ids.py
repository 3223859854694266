"""The ids of a whole text, straight from the tokenizers library."""

from tokenizers import Tokenizer


def plain_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids
