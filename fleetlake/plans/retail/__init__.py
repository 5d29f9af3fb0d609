"""Sales reports over the customer, order, line item and product tables."""
