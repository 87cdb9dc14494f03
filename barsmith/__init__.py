"""Spark jobs that maintain a warehouse of stock and futures price bars:
normalising vendor feeds, corporate-action factors and forward adjustment,
futures dominant-contract rolls, incremental refresh and data-quality audits."""
