"""Decision-diagram audit of what each filter removes under every filter order. The entry point is `orders`."""
