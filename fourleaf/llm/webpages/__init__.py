"""Main content extraction from web pages using a bidirectional LSTM block classifier. The entry point is `extraction`."""
