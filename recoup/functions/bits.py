"""Bitmap encoding of integer sets, with 64 consecutive integers per word."""


def bitmap_word_index(value: str) -> str:
    """Return the index of the 64-bit word that contains the value's bit."""
    return f"shiftright(bigint({value}), 6)"


def bitmap_bit_mask(value: str) -> str:
    """Return a 64-bit mask with only the value's bit set."""
    return f"shiftleft(1L, int(bigint({value}) & 63))"
