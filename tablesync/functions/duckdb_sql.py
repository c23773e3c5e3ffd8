"""DuckDB SQL pieces used by the reference queries that check the jobs.

DuckDB's own ``hash`` is a different function, so the seed-42 Murmur3 variant
that Spark's ``hash`` computes for strings is spelled out here step by step:
UTF-8 bytes, little-endian 4-byte words, then each trailing byte as its own
sign-extended word, the Murmur3 mix and the final avalanche.  All arithmetic
is unsigned and reduced modulo 2^32 after every multiplication.
"""

from __future__ import annotations

M32 = "4294967296::UBIGINT"


def _mix(h: str, k: str) -> str:
    k1 = f"(({k} * 3432918353::UBIGINT) % {M32})"
    r1 = f"((({k1} << 15) | ({k1} >> 17)) % {M32})"
    k2 = f"(({r1} * 461845907::UBIGINT) % {M32})"
    h2 = f"xor({h}, {k2})"
    r2 = f"((({h2} << 13) | ({h2} >> 19)) % {M32})"
    return f"(({r2} * 5::UBIGINT + 3864292196::UBIGINT) % {M32})"


def murmur3_sql(relation: str, keys: list[str], value: str, out: str) -> str:
    """A subquery over ``relation`` giving ``keys`` and ``out`` = Spark ``hash(value)``.

    ``value`` must be a VARCHAR expression; NULL gives 42.
    """
    ks = ", ".join(keys)
    word = ("(b[4*j+1] + b[4*j+2]*256::UBIGINT + b[4*j+3]*65536::UBIGINT"
            " + b[4*j+4]*16777216::UBIGINT)::UBIGINT")
    tail = ("(CASE WHEN b[i+1] > 127 THEN b[i+1] + 4294967040::UBIGINT"
            " ELSE b[i+1] END)::UBIGINT")
    return f"""(
SELECT {ks}, (CASE WHEN v IS NULL THEN 42
        WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END)::INTEGER AS {out}
FROM (SELECT {ks}, v, xor(h3, h3 >> 16) AS h
 FROM (SELECT {ks}, v, (xor(h2, h2 >> 13) * 3266489909::UBIGINT) % {M32} AS h3
  FROM (SELECT {ks}, v, (xor(h1, h1 >> 16) * 2246822507::UBIGINT) % {M32} AS h2
   FROM (SELECT {ks}, v, xor(hb, n::UBIGINT) AS h1
    FROM (SELECT {ks}, v, n,
            list_reduce(list_prepend(42::UBIGINT, words), lambda h, k: {_mix('h', 'k')}) AS hb
     FROM (SELECT {ks}, v, n, list_concat(
              list_transform(range(0, n // 4), lambda j: {word}),
              list_transform(range(4 * (n // 4), n), lambda i: {tail})) AS words
      FROM (SELECT {ks}, v, n,
              list_transform(range(0, n), lambda i: ('0x' || substr(hx, 2*i+1, 2))::UBIGINT) AS b
       FROM (SELECT {ks}, {value} AS v, COALESCE(strlen({value}), 0)::BIGINT AS n,
                    hex(encode(COALESCE({value}, ''))) AS hx
             FROM {relation}))))))))
)"""
