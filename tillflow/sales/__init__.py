"""Reports on revenue, products, stores and customers."""
