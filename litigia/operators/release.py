"""Releases of the enriched cases in which people are hidden but can still be counted."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plaintiffs without a company id that are public bodies, not people.
PUBLIC_PLAINTIFFS = ("IBAMA", "INCRA", "MPF")
CODE_DIGITS = 32
_BLOCK = 64


def keyed_code(value: Column, key: str, kind: str) -> Column:
    """A code of 32 hex digits for a text: its HMAC-SHA256 under a secret key; null stays null.

    Equal texts of one `kind` get equal codes in every run with the same key.
    Without the key a code can't be computed, so nobody can try out names.
    """
    if not key:
        raise ValueError("a release needs a secret key")
    secret = key.encode("utf-8")
    secret = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(byte ^ pad for byte in secret).hex())) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{kind}:"), value), "UTF-8")
    code = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return F.substring(code, 1, CODE_DIGITS)


def pseudonymize_cases(gold: DataFrame, key: str) -> DataFrame:
    """Gold rows with codes for case numbers, private plaintiffs and lawyers, and without the free status text.

    Plaintiffs with a company id and the known public bodies keep their
    names. Lawyers are coded one by one, alike on both sides, so counts per
    case and per lawyer are those of the original. The key takes part in
    the query plan; keep event logs as safe as the key.
    """
    private = F.col("empresa_polo_ativo_cnpj").isNull() & ~F.col("empresa_polo_ativo_nome").isin(*PUBLIC_PLAINTIFFS)
    plaintiff = F.col("empresa_polo_ativo_nome")

    def lawyers(column: str) -> Column:
        return F.array_join(F.transform(F.split(column, ", "), lambda entry: keyed_code(entry, key, "advogado")), ", ")

    return gold.drop("status").withColumns({
        "numero_processo": keyed_code(F.col("numero_processo"), key, "processo"),
        "empresa_polo_ativo_nome": F.when(private, keyed_code(plaintiff, key, "nome")).otherwise(plaintiff),
        "adv_ativo": lawyers("adv_ativo"),
        "adv_passivo": lawyers("adv_passivo"),
    })
