"""Customer billing, vendor purchasing and product recommendations."""
