"""Validate the checksums embedded in published key formats to rule out false positives."""

import hashlib
import string
import zlib

# Digit alphabets of the three encodings, and the generator of the Bech32 code (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that ``prefix_body`` is followed by the CRC-32 of the body, as six base-62 digits."""
    payload = token.partition("_")[2]
    return zlib.crc32(payload[:-6].encode()) == _decode_digits(payload[-6:], BASE62)


def is_base58check(key: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_digits(key, BASE58)
    leading_zeros = len(key) - len(key.lstrip(BASE58[0]))
    decoded = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(key: str) -> bool:
    """Check that ``<prefix>1<data>`` has a valid Bech32 checksum (polymod remainder of 1)."""
    prefix, _, data = key.lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    remainder = 1
    for value in [*high_bits, 0, *low_bits, *map(BECH32.index, data)]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            if overflow >> bit & 1:
                remainder ^= term
    return remainder == 1


def _decode_digits(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
