"""Labelled web pages that the main-text model is trained on.

Made up for the purpose.  A page is a list of leaf blocks in order: + for main
text or - for the rest, the path of elements with class or id words after dots,
the share of the text that is linked in tenths, and the text.
"""

PAGES = """
- header.site.header a.logo | 9 | The Harbour Times
- nav.menu ul li a | 9 | Home
- nav.menu ul li a | 9 | World
- nav.menu ul li a | 9 | Contact us
- div.ad | 0 | Fresh coffee at your door every week.
+ article h1 | 0 | New bridge opens after four years of work
+ article p | 0 | The bridge across the northern harbour opened on Monday, four years after the first stone was laid.
+ article p | 0 | Traffic was light.
+ article p | 0 | Officials expect that about nine thousand cars will use it every day, and they promised that the old ferry will keep running until spring.
- footer p | 3 | © 2021 The Harbour Times. All rights reserved.

- nav ul li a | 9 | the
- nav ul li a | 9 | and
- nav ul li a | 9 | entire
- div.ad | 0 | Buy two pairs of shoes and pay for one. Only this week.
+ article h1 | 0 | How to keep bees in a small garden.
+ article p b | 0 | Bees need little room, but they do need quiet, shade and water close by.
+ article p | 0 | Yes.
+ article p | 0 | Put the hive on a stand, turn its entrance away from the path, and plant herbs that flower early; the colony will find the rest on its own.
+ article p | 0 | To it.
- footer | 0 | © garden.example · Tips for every season.

- header div.top a | 9 | Sign in
- div.navbar ul li a | 9 | Products
- div.navbar ul li a | 9 | Prices
- div.cookie.notice p | 1 | We use cookies to improve your visit. By staying here you accept them.
+ main h1 | 0 | Installing the pump
+ main p | 0 | Switch off the power before you open the case. Wait until the fan has stopped.
+ main ul li | 0 | Remove both screws
+ main ul li | 0 | Lift the cover, then pull out the old filter.
+ main h2 | 0 | First start
+ main p | 0 | Fill the tank, close the valve and press the green button; the pump should run within a minute.
- aside.sidebar h3 | 0 | Related articles
- aside.sidebar ul li a | 9 | Cleaning the filter
- aside.sidebar ul li a | 9 | Spare parts and where to order them
- footer div a | 9 | Privacy

- div.header h1 | 9 | Kitchen notes
- div.menu a | 9 | Recipes
- div.menu a | 9 | About
+ div.content div.post h2 | 0 | Lentil soup for cold evenings
+ div.content div.post p | 0 | This soup takes half an hour and needs only one pot. My grandmother made it every Friday in winter.
+ div.content div.post p | 1 | Rinse the lentils, chop the onions, and fry them slowly until they are soft and brown.
+ div.content div.post blockquote p | 0 | Never salt lentils before they are done.
- div.content div.share a | 9 | Share this post
- div.content div.comments h3 | 0 | 3 comments
- div.content div.comments div.comment p | 0 | I made this yesterday and the whole family loved it, thank you so much!
- div.content div.comments div.comment p | 0 | Can I use red lentils instead? Mine were finished after ten minutes.
- div.content form.reply label | 0 | Leave a reply
- div.sidebar div.widget p | 0 | Subscribe to my letter and get one recipe a week.
- div.footer p | 2 | Copyright 2019 Kitchen notes

- header nav a | 9 | News
- header nav a | 9 | Sport
- section.banner.advert p | 2 | Holidays by the sea from 99 a night, book now and save.
+ article header h1 | 0 | Team wins the cup in extra time
+ article header p | 0 | A late goal decided a final that nobody will forget.
+ article section p | 0 | It was the third attempt in five years, and for most of the evening it looked like another defeat for the visitors.
+ article figure figcaption | 0 | The captain after the match.
- article aside.related a | 9 | Read more: how the final was lost last year
- article div.promo.ad p | 1 | Watch every match live with our new offer.
+ article section p | 0 | "We never stopped running," the coach said.
- article form.newsletter p | 0 | Get the news by mail every morning.
- section.comments article.comment p | 0 | What a match, I still cannot believe that they turned it around in the last minute.
- section.comments article.comment p | 0 | The referee was the best man on the field.
- footer ul li a | 9 | Imprint

- div.topbar.menu ul li a | 9 | Forum
- div.alert.notice | 0 | This site will be closed for maintenance on Sunday night.
+ div.main div.article h1 | 0 | Why old maps matter
+ div.main div.article p | 0 | Old maps show what people knew, and more often what they wanted others to believe.
+ div.main div.article p | 2 | A coast drawn too long made a voyage look harder, and a town drawn too large made its owner look rich.
+ div.main div.article table tr td | 0 | Scale
+ div.main div.article table tr td | 0 | One to fifty thousand
+ div.main div.article pre | 0 | north = 0; east = 90
- div.main div.tags a | 9 | history
- div.main div.pagination a | 9 | Next page
- div.right.column.sidebar p | 0 | Our shop has prints of all maps shown here, framed and unframed, at fair prices.
- div.bottom.footer p | 4 | Terms · Privacy · Contact

- nav.breadcrumb a | 9 | Library
- div.popup.subscribe form p | 0 | Join two thousand readers. Enter your address below.
- div.popup.subscribe form button | 0 | Subscribe
+ article h1 | 0 | A short history of paper
+ article div p | 0 | Paper reached the west slowly, along the same roads as silk and glass, and it took centuries until it was cheap.
+ article div h3 | 0 | Mills
+ article div p | 0 | Rags were sorted, soaked and beaten. Then came the frame.
+ article div ol li | 0 | Dip the frame
+ article div ol li | 0 | Shake it twice, and let the water run off.
- article footer.author p | 2 | About the author: she writes about craft and trade.
- article nav.pager a | 9 | Previous article
- div.disqus.comments p | 0 | My father worked in a mill like this one, it was loud and wet all year.
- aside p | 0 | Visit our museum, open daily from nine to five.
- footer p | 0 | Made with care in a small town.
"""


def labelled_pages() -> list[list[tuple[int, list[tuple[str, list[str]]], float, str]]]:
    """Pages as lists of (label, path of (tag, class words), linked share, text)."""
    pages = []
    for page in PAGES.strip().split("\n\n"):
        blocks = []
        for line in page.split("\n"):
            where, linked, text = line[2:].split(" | ", 2)
            path = [(tag, words) for tag, *words in (step.split(".") for step in where.split())]
            blocks.append((int(line[0] == "+"), path, int(linked) / 9, text))
        pages.append(blocks)
    return pages
