"""Checksum validation to filter out false positives in secret detection."""

import hashlib
import string
import zlib
from functools import reduce

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Bech32 generator coefficients, from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32(token: str) -> bool:
    """Check that ``prefix_body`` ends with the six-digit Base62 CRC-32 of the rest of its body."""
    body = token.partition("_")[2]
    return _decode_digits(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_base58_check(text: str) -> bool:
    """Validate the Base58Check checksum: the first four bytes of the payload's double SHA-256."""
    number = _decode_digits(text, BASE58)
    leading_zeros = len(text) - len(text.lstrip(BASE58[0]))
    data = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(text: str) -> bool:
    """Check that the text has a valid Bech32 checksum."""
    prefix, _, data = text.lower().rpartition("1")
    high_bits = [ord(c) >> 5 for c in prefix]
    low_bits = [ord(c) & 31 for c in prefix]
    remainder = 1
    for value in (*high_bits, 0, *low_bits, *map(BECH32.index, data)):
        top = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            if top >> bit & 1:
                remainder ^= term
    return remainder == 1


def _decode_digits(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
