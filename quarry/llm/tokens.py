"""Public tokenizers inside Spark tasks."""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=2)
def _parse(definition: str, plain_text: bool):
    from tokenizers import Tokenizer

    # A task has one core; threads of its own would take those of other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = plain_text
    return tokenizer


class SharedTokenizer:
    """A tokenizer whose definition travels with the tasks; executors need no file.

    With ``plain_text``, the names of special tokens inside texts are ordinary text.
    """

    def __init__(self, definition, plain_text: bool):
        self._definition, self._plain_text = definition, plain_text

    @property
    def value(self):
        return _parse(self._definition.value, self._plain_text)


def shared_tokenizer(spark: SparkSession, path: str, plain_text: bool = True) -> SharedTokenizer:
    with open(path, encoding="utf-8") as file:
        return SharedTokenizer(spark.sparkContext.broadcast(file.read()), plain_text)
