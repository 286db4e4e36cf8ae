"""Lazy DataFrame operators: combine, clean, enrich and summarise trips."""
