"""The consistent-hash ring's key hash as a Spark Column expression.

hash(s): start from the 32-bit FNV offset basis, and for each UTF-16 code unit u
of s set h = ((h XOR u) * FNV prime) mod 2^32 (FNV-1a). Then, in signed 32-bit
arithmetic with wraparound: h *= 8193; h ^= h >> 7; h *= 9; h ^= h >> 17; h *= 33
(arithmetic shifts). The result is |h|, always in [0, 2^31 - 1].

The arithmetic runs in bigint and truncates explicitly, so it is exact and safe
under ANSI mode (no integer overflow is ever raised).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 32-bit FNV-1a parameters: offset basis and prime.
FNV_OFFSET_BASIS = 2166136261
FNV_PRIME = 16777619
# Multipliers of the final avalanche steps (h += h << 13, h += h << 3, h += h << 5).
MIX_MULTIPLIERS = (8193, 9, 33)
# Arithmetic right shifts of the final avalanche steps.
MIX_SHIFTS = (7, 17)

_LOW32 = 0xFFFFFFFF


def _s32(x: Column) -> Column:
    """Sign-extend the low 32 bits of a bigint."""
    return F.shiftright(F.shiftleft(x, 32), 32)


def _mix(h: Column) -> Column:
    m1, m2, m3 = MIX_MULTIPLIERS
    r1, r2 = MIX_SHIFTS
    h = _s32(h * F.lit(m1))
    h = h.bitwiseXOR(F.shiftright(h, r1))
    h = _s32(h * F.lit(m2))
    h = h.bitwiseXOR(F.shiftright(h, r2))
    h = _s32(h * F.lit(m3))
    return F.abs(h)


def _fnv_step(acc: Column, unit: Column) -> Column:
    return (acc.bitwiseXOR(unit) * F.lit(FNV_PRIME)).bitwiseAND(F.lit(_LOW32))


def ring_hash(c: Column | str) -> Column:
    """Ring hash of a string column (NULL gives NULL).

    The fold walks the string's code points (``split(s, '')``); a code point
    above U+FFFF is fed as its two UTF-16 surrogate units, so the result is the
    hash over UTF-16 code units without building an encoded copy of the text.
    """
    s = F.col(c) if isinstance(c, str) else c
    chars = F.when(F.length(s) > 0, F.split(s, "", -1)).otherwise(
        F.array().cast("array<string>")
    )

    def step(acc: Column, ch: Column) -> Column:
        cp = F.ascii(ch).cast("bigint")
        supplementary = cp - F.lit(0x10000)
        high = F.lit(0xD800) + F.shiftright(supplementary, 10)
        low = F.lit(0xDC00) + supplementary.bitwiseAND(F.lit(0x3FF))
        return F.when(cp > 0xFFFF, _fnv_step(_fnv_step(acc, high), low)).otherwise(
            _fnv_step(acc, cp)
        )

    h = F.aggregate(chars, F.lit(FNV_OFFSET_BASIS).cast("bigint"), step, _mix)
    return F.when(s.isNotNull(), h)


def vnode_owner(label: Column | str) -> Column:
    """The physical node of a virtual-node label (``<node>vn<replica>``): the label
    without its final ``vn`` + digits suffix, so ``svn1vn3`` gives ``svn1``."""
    c = F.col(label) if isinstance(label, str) else label
    return F.regexp_replace(c, "vn[0-9]+\\z", "")
