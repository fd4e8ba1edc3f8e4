"""Log readers and writers: decode keyed JSON logs, write them back."""
