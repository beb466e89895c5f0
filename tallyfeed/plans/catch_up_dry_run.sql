-- What a full run on 2024-03-01 would do, per feed: the same as it does.
{{catch_up_all_feeds}}
