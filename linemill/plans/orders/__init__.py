"""The order log: validation, top orders, warehouse tables, sales reports and basket analysis."""
