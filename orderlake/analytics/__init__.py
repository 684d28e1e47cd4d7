"""Dashboard analytics for sales, customers, margin, inventory and market baskets."""
