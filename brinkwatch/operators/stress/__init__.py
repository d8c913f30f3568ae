"""Stress tests that measure the effect of revenue, cost and asset shocks on each company's Z-score.

A shock (r, c, a) multiplies revenue and working capital by 1 + r, EBIT by (1 + r)(1 - c) and total assets by
1 + a. Retained earnings, liabilities and market cap are unchanged. Stress can raise Z: lower total assets increase
the ratios, and negative EBIT shrinks in proportion to revenue.
"""
