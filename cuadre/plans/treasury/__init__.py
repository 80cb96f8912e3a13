"""Treasury reports on advance payments, their recipients and the bank levy."""
