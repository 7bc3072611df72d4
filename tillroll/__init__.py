"""tillroll: commerce analytics for an online print-on-demand shop, on PySpark.

Landed vendor records (storefront orders, catalogue syncs, print-provider
sub-orders, ad insights, web analytics, payouts, wallets, bank and card
feeds, email and page audits) become typed tables; merges are idempotent
and respect manual locks; fees and cost of goods are reconciled to orders;
reports (profit and loss, cash reconciliation, product performance,
funnels, alerts and a live sales snapshot) are DataFrame plans.
"""

from tillroll.config import RunConfig
from tillroll.session import build_session, checkpoint_root

__all__ = ["RunConfig", "build_session", "checkpoint_root"]
