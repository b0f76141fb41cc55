"""Reports on sales, customers, staff and the product assortment."""
