"""Compositions of operators: the derived-table layers and runnable reports over a table folder."""
