"""Dashboard queries over the star schema: sales, customers, baskets and inventory."""
