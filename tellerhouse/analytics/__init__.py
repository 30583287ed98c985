"""Branch, customer, account, loan, fraud and transfer analytics, built on the silver layer and the published ledger."""
