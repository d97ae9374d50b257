"""Data marts for analysts, built on current bars, transactions and articles."""
