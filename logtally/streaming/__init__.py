"""Jobs that keep tables current from a stream of logs.

Log rows land days late and carry implausible times, and an audit must count them all the same. So
no job here sets a watermark: a late row corrects the result instead of being dropped. Results do
not depend on batch boundaries or restarts.
"""
