"""Column expressions shared by the jobs; all run inside the JVM."""

from tallyline.functions.text import (
    decode_utf8,
    java_trim,
    single_space_tokens,
    whitespace_tokens,
)
from tallyline.functions.random import seeded_draw

__all__ = [
    "decode_utf8",
    "java_trim",
    "single_space_tokens",
    "whitespace_tokens",
    "seeded_draw",
]
